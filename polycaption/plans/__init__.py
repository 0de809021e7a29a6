"""Predefined queries over a data directory: functions from ``(spark, data_dir)`` to a DataFrame.

The input tables are listed in ``sources.catalog``. Queries that write use a scratch directory
under ``spark.checkpoint.dir`` and return the data read back from it. Most queries have a matching
``*_SQL`` constant with the equivalent DuckDB SQL; the tests compare the two results.
"""
