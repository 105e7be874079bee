"""Batch jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write output also take an ``output_dir``. Each module has a companion ``*_sql`` module with
equivalent DuckDB queries, which the tests use as reference implementations.
"""
