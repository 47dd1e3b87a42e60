"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

A ``<topic>_sql`` module holds the DuckDB reference SQL for the queries in ``<topic>``. That SQL
favours clear correctness over performance, and the tests compare query results against it.
"""
