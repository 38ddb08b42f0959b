"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

The data directory contains the Parquet tables defined in ``sources.tables``. Queries that write
data also accept an ``output`` directory, which defaults to a new path in the shared workspace.
"""
