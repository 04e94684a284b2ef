"""Time travel, version history and retention for the customer comments change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.operators.changelog import SAFE_RETENTION_HOURS, VERSION_COL, ChangeLog
from tablemill.sources.files import read_table
from tablemill.workspace import Workspace

KEY = "comment_id"
TEXT_COL = "comment_text"


def read_comment_changelog(spark: SparkSession, data_dir: str) -> ChangeLog:
    return ChangeLog(read_table(spark, data_dir, "survey_changes"), KEY)


def comment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commit timestamp, change counts by type and live row count for each table version."""
    return read_comment_changelog(spark, data_dir).history()


def comments_as_of_time(
    spark: SparkSession, data_dir: str, time: datetime = datetime(2024, 6, 10)
) -> DataFrame:
    """Return the comments snapshot as of ``time``, which is empty before the first commit."""
    changelog = read_comment_changelog(spark, data_dir)
    version = changelog.version_at(time)
    snapshot = changelog.snapshot(version).filter(F.lit(version is not None))
    table_version = F.lit(version).cast("bigint").alias("table_version")
    return snapshot.select(
        KEY, table_version, F.col(VERSION_COL).alias("changed_in"), TEXT_COL
    )


def comment_version_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    retention_hours: float = SAFE_RETENTION_HOURS,
    force: bool = False,
) -> DataFrame:
    """Copy the data needed by versions within the retention period to a new store.

    Return the row count and total text length of each retained version, computed from the new store.
    """
    path = Workspace(spark, "comment_retention", output_dir).path("retained")
    store = read_comment_changelog(spark, data_dir).retain(path, retention_hours, force)
    return store.totals({"live_rows": F.lit(1), "text_length": F.length(TEXT_COL)})
