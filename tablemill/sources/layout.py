"""Compact, cluster and repartition Parquet files without changing their rows. The source is never modified."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.sources.files import write_parquet
from tablemill.workspace import materialize, get_partition_count

ROWS_PER_FILE = 1_000_000
FILE_PATH = "_metadata.file_path"


def compact_files(
    df: DataFrame, target_path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact small files without a shuffle, producing fewer than twice the minimum number of files."""
    num_partitions = max(1, math.ceil(df.count() / rows_per_file))
    df.coalesce(num_partitions).write.option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(target_path)
    return df.sparkSession.read.schema(df.schema).parquet(target_path)


def cluster_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    min_files: int = 1,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Range-partition a Parquet scan by ``keys`` into evenly sized, sorted partitions.

    A hash of the source file path and row index breaks ties. This spreads skewed keys across partitions
    and keeps partition assignment deterministic on task retries.
    """
    num_files = max(min_files, math.ceil(df.count() / rows_per_file))
    salted_df = df.withColumn("_origin", F.xxhash64(FILE_PATH, "_metadata.row_index"))
    return (
        salted_df.repartitionByRange(num_files, *keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )


def write_clustered(
    df: DataFrame, target_path: str, keys: Sequence[str], min_files: int = 1
) -> DataFrame:
    """Rewrite a Parquet scan clustered by ``keys`` so lookups can skip most files using min/max statistics."""
    cluster_by_keys(df, keys, min_files).write.parquet(target_path)
    return df.sparkSession.read.schema(df.schema).parquet(target_path)


def write_part_files(df: DataFrame, path: str, num_files: int) -> DataFrame:
    """Overwrite ``path`` with ``num_files`` evenly sized Parquet files and validate the file and row counts.

    ``df`` is read twice, so pass materialized data. Fewer files are written only if there are fewer rows than files.
    """
    row_count = df.count()
    # Round-robin repartitioning runs per input partition, so at least one must have a row for every output file.
    source_df = (
        df
        if row_count >= num_files * get_partition_count(df)
        else materialize(df.coalesce(1))
    )
    written_df = write_parquet(source_df.repartition(num_files), path)
    actual = (len(written_df.inputFiles()), written_df.count())
    expected = (num_files, row_count)
    if actual[1] != row_count or (actual[0] != num_files and row_count >= num_files):
        raise OSError(f"{path} holds (files, rows) = {actual} instead of {expected}")
    return written_df


def summarize_files(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per scanned file: ``file``, ``file_rows`` and, given keys, ``first_key`` and ``last_key``."""
    aggregations = [F.count("*").alias("file_rows")]
    if keys:
        aggregations += [
            F.min(F.struct(*keys)).alias("first_key"),
            F.max(F.struct(*keys)).alias("last_key"),
        ]
    return df.groupBy(F.col(FILE_PATH).alias("file")).agg(*aggregations)
