"""Batch jobs, organized into one package per domain.

A job is a function that takes a SparkSession and ``data`` (a directory or a mapping of table names to DataFrames)
and returns a DataFrame. Jobs that write output also take ``out_dir``. Each package's ``sql`` module defines
equivalent DuckDB queries, which the tests use as reference implementations.
"""
