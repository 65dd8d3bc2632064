"""Batch jobs for the shop, with one module per subject area.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write take the
warehouse directory as ``root`` and default to a scratch warehouse. Each ``*_sql`` module defines
DuckDB reference queries for the corresponding job module, and the tests compare their results.
"""
