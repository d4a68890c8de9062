"""Predefined queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Those that write
tables also take ``warehouse_dir``, which defaults to a new scratch directory. The matching
``*_sql`` modules provide DuckDB reference queries, and the tests compare the results.
"""
