"""Storage for intermediate results and job outputs.

Everything is written to the shared directory set by ``spark.checkpoint.dir``, so data survives executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablemill.sources import storage
from tablemill.sources.files import write_parquet

log = logging.getLogger(__name__)

_MAX_MERGE_PARTITIONS = 4096


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tablemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def generate_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for directories and catalog objects."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def generate_folder_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared directory."""
    return storage.join(
        get_shared_root(spark), "tablemill", generate_unique_name(prefix)
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so later reads see the same rows and partitions."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


def materialize_columns(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory. Use for wide tables that benefit from column pruning."""
    return write_parquet(df, generate_folder_path(df.sparkSession, "table"))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the context, e.g. for repeated reads during an iterative fit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect ``df`` to the driver as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(
            f"there are more than {max_rows} {description}, too many to send to every task"
        )
    return table


def run_in_parallel(
    spark: SparkSession, func: Callable, items: Sequence, max_workers: int | None = None
) -> list:
    """Apply ``func`` to each item concurrently. Spark jobs inherit the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max_workers or len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions. Intended for materialized data, since it triggers any pending shuffle."""
    return df.rdd.getNumPartitions()


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that fully utilizes the cluster for compute-intensive work."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure materialized data has at least one partition per core before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if get_partition_count(df) < num_cores else df


def limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to a bounded number of partitions before merging per-partition sketches or top-k results."""
    return df.coalesce(
        max(_MAX_MERGE_PARTITIONS, df.sparkSession.sparkContext.defaultParallelism)
    )


class Workspace:
    """A job's output directory. Defaults to a new path under the shared directory."""

    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self.job = job
        self.folder = folder or generate_folder_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, *parts: str) -> str:
        return storage.join(self.folder, *parts)

    def store(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet, overwriting any table of the same name, and read it back."""
        return write_parquet(df, self.path(name), partition_by)

    def report(self, name: str, metrics: Any) -> None:
        """Log metrics and save them as JSON alongside the job's tables."""
        log.info("%s %s: %s", self.job, name, metrics)
        storage.write_json(self.spark, self.path(f"{name}.json"), metrics)
