"""Streaming inference with a pretrained model."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.operators.joins import prefilter_lookup_table
from tablemill.sources.versioned import VersionedTable
from tablemill.streaming.triggers import (
    create_empty_batch,
    for_each_batch,
    run_available_now,
)


def append_to_files(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append a stream's new rows to a Parquet directory exactly once and return the directory's contents.

    Readers see only committed micro-batches, even while the query is running.
    """
    run_available_now(
        stream.writeStream.format("parquet").option("path", path), checkpoint
    )
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def score_and_log_batch(
    batch_df: DataFrame, model: Any, id_col: str, log: VersionedTable
) -> None:
    """Score and log the requests in a batch that are not yet logged. Rows with the same ID are treated as duplicates.

    Deduplicating against the log, rather than with a watermark, detects duplicates however late they arrive. Only
    the log's ID column is read, and only from files whose ID range overlaps the batch's.
    """
    requests_df = batch_df.dropDuplicates([id_col])
    if log.exists():
        min_id, max_id = batch_df.agg(F.min(id_col), F.max(id_col)).first()
        logged_df = log.read().filter(F.col(id_col).between(min_id, max_id))
        logged_df = prefilter_lookup_table(
            logged_df, log.version().row_count, batch_df, [id_col]
        )
        requests_df = requests_df.join(logged_df, id_col, "left_anti")
    log.append(model.transform(requests_df))
    log.merge_small_segments()


def score_and_log_stream(
    stream: DataFrame, model: Any, id_col: str, log: VersionedTable, checkpoint: str
) -> None:
    """Score and log the requests that have arrived since the last run, once per ID even if redelivered."""
    for_each_batch(
        stream,
        lambda batch_df: score_and_log_batch(batch_df, model, id_col, log),
        checkpoint,
    )
    if not log.exists():
        score_and_log_batch(create_empty_batch(stream), model, id_col, log)
