"""Built-in jobs: each takes a SparkSession and a data directory, and returns a DataFrame.

The directory contains the tables defined in ``termweave.sources.tables``. Jobs that write output
accept a path, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``x_sql`` module provides DuckDB reference queries for the jobs in ``x``, computing the same
results with different algorithms. The tests compare the two.
"""
