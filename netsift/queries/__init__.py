"""Predefined queries. Each takes a SparkSession and the directory of the standard tables, and returns a DataFrame.

Where a query can be expressed in SQL, the matching ``*_sql`` module holds an independent DuckDB reference
implementation, which the tests compare with the query's output.
"""
