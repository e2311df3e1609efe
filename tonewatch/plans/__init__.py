"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables described in :mod:`tonewatch.sources.tables`. Queries that
write output use a new directory under ``spark.checkpoint.dir``. Each query module has a matching
``*_sql`` module with DuckDB reference queries, which the tests use to verify the results.
"""
