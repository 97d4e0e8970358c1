"""Analytical queries, with one module per subject area.

Each public query takes a SparkSession and a source (a directory of tables or a ``Tables`` instance)
and returns a DataFrame. ``sql/`` contains the equivalent DuckDB queries used by the tests.
"""
