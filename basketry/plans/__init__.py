"""Runnable jobs: each takes ``(spark, folder)`` where ``folder`` holds the
stored tables (see ``basketry.sources.tables``), and returns a DataFrame.

SQL constants beside a job state the same result for DuckDB over the same
tables (registered as views under their table names); the test suite runs
both and compares.
"""
