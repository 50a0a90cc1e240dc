"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query that wraps a job runs it in a new scratch directory and returns the job's output. Each ``*_sql`` module
defines the equivalent DuckDB SQL for the queries in its sibling module.
"""
