"""Helpers for reading file streams and running queries with the ``availableNow`` trigger."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablemill.sources.files import Schema, create_local_dataframe
from tablemill.workspace import cached


def read_file_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory. Without ``files_per_batch``, a micro-batch reads all pending files."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all available data since ``checkpoint``. The query is stopped even if the caller is interrupted."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, process_batch: Callable[[DataFrame], None], checkpoint: str
) -> None:
    """Call ``process_batch`` on each new micro-batch. It must be idempotent, as batches are replayed after failures."""

    def process_cached_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df):
            process_batch(batch_df)

    run_available_now(stream.writeStream.foreachBatch(process_cached_batch), checkpoint)


def create_empty_batch(stream: DataFrame) -> DataFrame:
    """Create an empty batch with the stream's schema, used to initialize the sink before any files arrive."""
    return create_local_dataframe(stream.sparkSession, [], stream.schema)
