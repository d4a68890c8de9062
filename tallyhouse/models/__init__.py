"""Models trained on the request log: churn, funding, segments, traffic and routes."""
