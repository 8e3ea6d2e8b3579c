"""Standalone jobs: each takes a SparkSession and a data directory, and returns a DataFrame.

The directory is a warehouse or contains the sources and raw tables as ``<name>.parquet``. It is
never modified. Jobs that write tables use a new warehouse under the session's shared scratch
directory, so they are safe for testing a load or a rebuild. ``sql/`` contains equivalent DuckDB
queries that the tests use as a reference.
"""
