"""Predefined jobs that run on a directory of exported tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` contains the tables in
``schemas.TABLE_SCHEMAS`` as ``<name>.parquet``. Jobs never modify their input. Output is written to
a new workspace under ``spark.checkpoint.dir``, and streaming jobs run on a replay of the tables.

The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use as a reference.
"""
