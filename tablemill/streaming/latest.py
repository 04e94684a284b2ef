"""Maintain the latest record per key by upserting batches of changes that may arrive out of order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null
from tablemill.operators.joins import prefilter_lookup_table
from tablemill.operators.ordering import get_latest_per_key
from tablemill.sources.versioned import MAX_SEGMENTS, VersionedTable
from tablemill.streaming.triggers import create_empty_batch, for_each_batch

# Full compaction runs only when the rows merged since the last one reach this fraction of the base segment.
_COMPACTION_RATIO = 0.25


class LatestRecordTable:
    """A table of the latest change per key, by ``order_by``. Changes with null keys or ordering values are ignored.

    Each merge appends only the upserted rows as a delta segment, so write volume does not grow with the table.
    Segments are periodically compacted into one base segment. Merge deletes like any other change and filter
    them out on read: stored as tombstones, they prevent late-arriving older changes from restoring a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_segments: int = MAX_SEGMENTS,
    ):
        self.versions = VersionedTable(spark, path)
        self.keys = list(keys)
        self.order = list(order_by)
        self.max_segments = max_segments

    def read(self) -> DataFrame:
        """Return the latest record per key. Only delta segments are deduplicated; the base segment is just filtered."""
        version = self.versions.version()
        base_segment, *delta_segments = version.segments
        base_df = self.versions.read_segments(version, [base_segment])
        if not delta_segments:
            return base_df
        delta_df = self.versions.read_segments(version, delta_segments)
        return base_df.join(delta_df, self.keys, "left_anti").unionByName(
            get_latest_per_key(delta_df, self.keys, self.order)
        )

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert changes that are newer than the stored record for their key. Replaying a batch is idempotent."""
        changes_df = changes_df.filter(all_not_null([*self.keys, *self.order]))
        upserts_df = get_latest_per_key(changes_df, self.keys, self.order)
        if self.versions.exists():
            stored_df = prefilter_lookup_table(
                self.versions.read(),
                self.versions.version().row_count,
                changes_df,
                self.keys,
            )
            stored_values = F.struct(
                *(name for name in stored_df.columns if name not in self.keys)
            ).alias("_stored")
            current_df = get_latest_per_key(stored_df, self.keys, self.order).select(
                *self.keys, stored_values
            )
            stored_order = [F.col("_stored")[name].alias(name) for name in self.order]
            is_newer = stored_order[0].isNull() | (
                F.struct(*self.order) > F.struct(*stored_order)
            )
            upserts_df = upserts_df.join(current_df, self.keys, "left").filter(is_newer)

        base_count, *delta_counts = self.versions.append(
            self._to_store(upserts_df).drop("_stored")
        ).segments.values()
        if len(delta_counts) < self.max_segments:
            return
        if sum(delta_counts) >= _COMPACTION_RATIO * base_count:
            self.versions.write(self.read(), operation="fold")
        else:
            self.versions.merge_small_segments(self.max_segments, keep_oldest=1)

    def sync(self, stream: DataFrame, checkpoint: str) -> None:
        """Merge the micro-batches that have arrived since the last run."""
        for_each_batch(stream, self.merge, checkpoint)
        if not self.versions.exists():
            self.merge(create_empty_batch(stream))

    def _to_store(self, upserts_df: DataFrame) -> DataFrame:
        """Return the rows to write. If the table exists, the ``_stored`` struct holds each key's previous record."""
        return upserts_df
