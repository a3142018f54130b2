"""Named queries over a directory of landed Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in SQL
have a DuckDB reference implementation in ``sql/<name>.sql``, which the tests use to validate their results.
"""
