"""Predefined queries. Each takes a SparkSession and the source table directory, and returns a DataFrame.

Queries that can be expressed in SQL have an equivalent DuckDB statement named `<QUERY>_SQL`. The library never
runs this reference SQL; it documents the intended result, and the tests compare each query against it.
"""
