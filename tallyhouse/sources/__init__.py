"""Data sources and sinks: input tables, files, endpoints, databases and the warehouse."""
