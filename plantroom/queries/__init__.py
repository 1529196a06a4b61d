"""Predefined queries, each taking a SparkSession and a directory of stored tables and logs.

Queries that write tables use a new lake under the cluster's shared directory. Each module ``x``
has a companion ``x_sql`` module with the equivalent DuckDB SQL, used as a reference in tests.
"""
