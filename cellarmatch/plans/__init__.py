"""Runnable jobs: each function takes ``(spark, data_dir)``, reads the tables
it needs from ``data_dir`` and returns the result as a DataFrame.

Beside the jobs that a single SQL statement can describe sits that statement
(DuckDB dialect, over views named after the input tables); the test suite
runs both and compares them.
"""
