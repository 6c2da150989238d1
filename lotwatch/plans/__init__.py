"""Predefined queries.

Each query takes a SparkSession and the folder containing the source tables, and returns a DataFrame.
Queries that depend on the city or snapshot also take a ``Study``. If a query can be expressed in plain
SQL, the equivalent statement is in ``sql/`` under the same name.
"""
