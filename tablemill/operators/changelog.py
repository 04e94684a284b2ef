"""Time travel, history and retention for a table stored as a row-level change log, without replaying the log.

Each change is valid from its own version until the next change to its key. These validity intervals give the
metrics for all versions in one pass, whereas rebuilding each snapshot would scan the log once per version.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import timestamp_ntz_literal
from tablemill.operators.joins import broadcast_if_small
from tablemill.operators.ordering import (
    forward_fill,
    get_latest_per_key,
    add_running_totals,
)
from tablemill.sources import storage
from tablemill.sources.versioned import UnknownVersionError
from tablemill.workspace import materialize

# Readers of recent versions may still be running, so a shorter retention period requires force=True.
SAFE_RETENTION_HOURS = 168

VERSION_COL = "commit_version"
_CHANGE_COUNT_COLS = {"insert": "inserted", "update": "updated", "delete": "deleted"}


@dataclass(frozen=True)
class ChangeLog:
    """Change records with a ``key``, ``commit_version``, ``committed_at``, ``change_type`` and the new values.

    Each key has at most one change per version, but the log may contain duplicates of that change.
    """

    changes: DataFrame
    key: str

    def snapshot(self, version: int | None = None) -> DataFrame:
        """Return the table as of ``version`` (default: latest): the last change per key, excluding deleted keys."""
        changes_df = (
            self.changes
            if version is None
            else self.changes.filter(F.col(VERSION_COL) <= version)
        )
        return get_latest_per_key(changes_df, [self.key], [VERSION_COL]).filter(
            F.col("change_type") != "delete"
        )

    def versions(self) -> DataFrame:
        """Return each version with its commit timestamp, taken from its latest change."""
        return self.changes.groupBy(VERSION_COL).agg(
            F.max("committed_at").alias("committed_at")
        )

    def version_at(self, timestamp: datetime) -> int | None:
        """Return the highest version committed at or before ``timestamp``, or ``None`` if there is none."""
        committed_df = self.versions().filter(
            F.col("committed_at") <= timestamp_ntz_literal(timestamp)
        )
        return committed_df.agg(F.max(VERSION_COL)).first()[0]

    def intervals(self) -> DataFrame:
        """Deduplicate the changes and add ``next_version``, the version of the next change to the same key."""
        deduped_df = get_latest_per_key(
            self.changes, [self.key, VERSION_COL], ["committed_at"]
        )
        return deduped_df.withColumn(
            "next_version",
            F.lead(VERSION_COL).over(Window.partitionBy(self.key).orderBy(VERSION_COL)),
        )

    def history(self) -> DataFrame:
        """Return each version's timestamp, ``inserted``/``updated``/``deleted`` counts and resulting ``live_rows``."""
        deduped_df = self.changes.select(
            self.key, VERSION_COL, "committed_at", "change_type"
        ).distinct()
        is_live = (F.col("change_type") != "delete").cast("int")
        was_live = F.lag(is_live, default=0).over(
            Window.partitionBy(self.key).orderBy(VERSION_COL)
        )
        versions_df = (
            deduped_df.withColumn("growth", is_live - was_live)
            .groupBy(VERSION_COL)
            .agg(
                F.max("committed_at").alias("committed_at"),
                *(
                    F.count_if(F.col("change_type") == kind).alias(name)
                    for kind, name in _CHANGE_COUNT_COLS.items()
                ),
                F.sum("growth").alias("growth"),
            )
        )
        return add_running_totals(versions_df, [], [VERSION_COL], ["growth"]).select(
            VERSION_COL,
            "committed_at",
            *_CHANGE_COUNT_COLS.values(),
            F.col("growth_so_far").alias("live_rows"),
        )

    def retain(
        self, path: str, hours: float = SAFE_RETENTION_HOURS, force: bool = False
    ) -> RetainedChangeLog:
        """Write only the rows needed by the retained versions to a new directory at ``path``.

        Retains the highest version and every version committed at most ``hours`` before the last commit.
        """
        if hours < SAFE_RETENTION_HOURS and not force:
            raise ValueError(
                f"a retention under {SAFE_RETENTION_HOURS} hours needs force=True, got {hours}"
            )
        retained_log = RetainedChangeLog(self.changes.sparkSession, path)
        versions_df = materialize(self.versions())
        cutoff = versions_df.agg(F.max("committed_at")).scalar() - F.lit(
            timedelta(hours=hours)
        )
        is_retained = (
            F.col(VERSION_COL) == versions_df.agg(F.max(VERSION_COL)).scalar()
        ) | (F.col("committed_at") >= cutoff)
        flagged_df = versions_df.withColumn("kept", is_retained).withColumns(
            {
                "_age": -F.col(VERSION_COL),
                "next_kept": F.when(F.col("kept"), F.col(VERSION_COL)),
            }
        )
        versions_df = materialize(
            forward_fill(flagged_df, [], ["_age"], "next_kept").drop("_age")
        )

        # Retain a row if it is still valid at the first retained version at or after its commit version.
        intervals_df = self.intervals().join(
            broadcast_if_small(versions_df.select(VERSION_COL, "next_kept")),
            VERSION_COL,
        )
        still_valid = F.col("next_version").isNull() | (
            F.col("next_kept") < F.col("next_version")
        )
        retained_df = intervals_df.filter(
            (F.col("change_type") != "delete") & still_valid
        ).drop("next_kept")
        retained_df.sortWithinPartitions(VERSION_COL).write.parquet(
            retained_log.rows_path
        )
        versions_df.drop("next_kept").write.parquet(retained_log.versions_path)
        return retained_log


class RetainedChangeLog:
    """A change log after retention has been applied. Expired versions are listed but cannot be read."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.rows_path = storage.join(path, "rows")
        self.versions_path = storage.join(path, "versions")

    def versions(self) -> DataFrame:
        """Return every version with its commit timestamp and a ``kept`` flag that marks retained versions."""
        return self.spark.read.parquet(self.versions_path)

    def read(self, version: int) -> DataFrame:
        if (
            self.versions()
            .filter(F.col("kept") & (F.col(VERSION_COL) == version))
            .isEmpty()
        ):
            raise UnknownVersionError(f"version {version} has expired or never existed")
        not_superseded = F.col("next_version").isNull() | (
            F.col("next_version") > version
        )
        retained_df = self.spark.read.parquet(self.rows_path)
        return retained_df.filter(
            (F.col(VERSION_COL) <= version) & not_superseded
        ).drop("next_version")

    def totals(self, measures: Mapping[str, Column]) -> DataFrame:
        """Sum each named measure over every version's snapshot. Totals are null for expired versions."""
        retained_df = self.spark.read.parquet(self.rows_path).withColumns(
            dict(measures)
        )
        boundaries_df = retained_df.select(
            *measures,
            F.posexplode(F.array(VERSION_COL, "next_version")).alias(
                "_leaves", VERSION_COL
            ),
        )
        sign = 1 - 2 * F.col("_leaves")
        deltas_df = boundaries_df.groupBy(VERSION_COL).agg(
            *(F.sum(sign * F.col(name)).alias(name) for name in measures)
        )
        totals_df = add_running_totals(
            self.versions().join(deltas_df, VERSION_COL, "left"),
            [],
            [VERSION_COL],
            list(measures),
        )
        total_exprs = (
            F.when(F.col("kept"), F.col(f"{name}_so_far")).alias(name)
            for name in measures
        )
        return totals_df.select(VERSION_COL, "committed_at", "kept", *total_exprs)
