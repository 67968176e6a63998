"""Built-in queries: each takes a Spark session and a directory of input tables, and returns a DataFrame.

A query that writes tables commits them to a new warehouse under ``spark.checkpoint.dir`` and
reads its results from there; its inputs are never modified. The ``*_sql`` modules are independent
DuckDB SQL reference implementations that the tests compare against.
"""
