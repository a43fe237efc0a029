"""Predefined queries over a directory of the standard tables.

Each query is a function of ``(spark, data_dir)``. Queries that write output use a new directory under
``spark.checkpoint.dir``. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
