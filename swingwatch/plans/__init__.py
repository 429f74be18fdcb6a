"""Batch jobs.

Every job takes a SparkSession, a source and keyword-only options, and returns a DataFrame. Jobs
that write their result also take an ``output`` directory. The ``sql`` directory next to each job's
module holds an equivalent DuckDB query, used to validate the result independently.
"""
