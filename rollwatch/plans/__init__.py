"""Named queries over a directory of input tables.

Each area's ``queries`` module defines functions that take ``(spark, tables)``, pass the tables to
operators and jobs, and return a DataFrame. All other parameters have defaults. Queries that write data
accept an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` files next to the code define the expected results independently, in DuckDB SQL.
"""
