"""DuckDB reference queries for :mod:`tallyhouse.plans.event_logs` reports that need no parsing."""

REPEATED_LOG_FILES = """
    SELECT file_key, min(file_key) OVER (PARTITION BY content) AS original_file,
           len(content) AS line_count
    FROM (SELECT file_key, list((line_no, line) ORDER BY line_no) AS content FROM log_lines
          WHERE regexp_matches(line, '[^[:space:]]') GROUP BY file_key)
    QUALIFY file_key <> original_file"""
