"""Predefined jobs that run on a folder of the tables in :mod:`triplesift.sources.tables`.

Each query is a function of ``(spark, tables)`` that returns a DataFrame. Any output is written to a
new folder under ``spark.checkpoint.dir``. Queries that can be expressed in SQL have a DuckDB
reference statement in an uppercase ``<NAME>_SQL`` constant, and the tests compare the two results.
"""
