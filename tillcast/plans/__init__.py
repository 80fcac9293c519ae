"""Predefined queries. Each takes a SparkSession and the input data directory, and returns a DataFrame.

The queries run the operators and jobs with the default settings in ``plans.defaults``. Where a result can be
expressed in SQL, the sibling ``<name>_sql`` module provides a DuckDB reference query as an independent check.
"""
