"""Prebuilt Spark jobs, grouped by dataset.

Each job takes a SparkSession and an input path and returns a DataFrame. ``data_dir`` is a directory of Parquet
tables named ``<table>.parquet``. Jobs that write tables, models or reports accept an ``output_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``. Each package's ``sql`` module contains independent DuckDB
reference queries that produce the expected results for the tests.
"""
