"""Batch jobs that maintain warehouse tables. Each is safe to interrupt at any point and rerun."""
