"""Predefined jobs. Each takes a SparkSession and the landing directory and returns a DataFrame.

Jobs that persist output take a ``store_dir``, which defaults to a new subdirectory of the shared
directory. Upserts and streams resume from an existing store. Jobs that write a full table or model
never overwrite, so they need a directory that does not already contain one.

A ``*_sql`` module next to a job module defines the equivalent DuckDB queries. The tests compare
their results.
"""
