"""Predefined queries over a directory of archive tables, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it end to end, writes to a scratch directory and returns the result.
Where the result can be expressed in SQL, the equivalent DuckDB statement follows the query.
"""
