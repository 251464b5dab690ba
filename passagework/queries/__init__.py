"""Predefined queries. Each takes a SparkSession and a data folder, and returns a DataFrame.

Queries that need to write use a scratch folder and never modify the data folder.
Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB
equivalent, and the tests compare the two.
"""
