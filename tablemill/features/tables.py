"""Feature tables: versioned tables with an enforced primary key, a description and tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tablemill.functions.columns import require_columns
from tablemill.operators.changes import diff_snapshots, find_key_violations, upsert
from tablemill.sources.versioned import Version, VersionedTable


class KeyViolationError(ValueError):
    """Raised when rows being written to a feature table have null or duplicate keys."""


def validate_keys(df: DataFrame, keys: Sequence[str]) -> None:
    require_columns(df, keys)
    violations = find_key_violations(df, keys).take(3)
    if violations:
        raise KeyViolationError(
            f"{list(keys)} is no valid key, for example: {[row.asDict() for row in violations]}"
        )


class FeatureTable:
    """Features indexed by key and optionally time. Every write validates its keys, then creates a new version."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self.versions = VersionedTable(spark, path)

    @classmethod
    def create(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str],
        *,
        time: str | None = None,
        partition_by: Sequence[str] = (),
        description: str = "",
        tags: Mapping[str, str] | None = None,
    ) -> FeatureTable:
        """Write ``df`` as a feature table. Existing data at ``path`` remains available as earlier versions."""
        validate_keys(df, [*keys, time] if time else keys)
        table = cls(df.sparkSession, path)
        properties = {
            "keys": list(keys),
            "time": time,
            "description": description,
            "tags": dict(tags or {}),
        }
        table.versions.write(
            df,
            partition_by=partition_by,
            schema_change="replace",
            operation="create",
            properties=properties,
        )
        return table

    @property
    def latest(self) -> Version:
        return self.versions.version()

    @property
    def primary_key(self) -> list[str]:
        """The key columns, followed by the time column if there is one."""
        properties = self.latest.properties
        return (
            [*properties["keys"], properties["time"]]
            if properties["time"]
            else properties["keys"]
        )

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        return self.versions.read(version, as_of)

    def merge(self, updates: DataFrame) -> Version:
        """Upsert rows and add new columns. Rows and columns absent from ``updates`` are unchanged."""
        key = self.primary_key
        validate_keys(updates, key)
        return self.versions.write(
            upsert(self.read(), updates, key), schema_change="merge", operation="merge"
        )

    def overwrite(self, df: DataFrame) -> Version:
        """Replace all rows. Omitted columns stay in the schema as nulls so that existing readers keep working."""
        validate_keys(df, self.primary_key)
        return self.versions.write(df, schema_change="merge", operation="overwrite")

    def remove(self, keys_df: DataFrame) -> Version:
        """Delete the rows matching ``keys_df``, which holds some or all of the primary key columns."""
        if non_key_columns := set(keys_df.columns) - set(self.primary_key):
            raise ValueError(f"these are no key columns: {sorted(non_key_columns)}")
        return self.versions.write(
            self.read().join(keys_df, keys_df.columns, "left_anti"), operation="remove"
        )

    def drop_features(self, *names: str) -> Version:
        """Drop columns from the schema without rewriting data files. Earlier versions still have them."""
        if key_columns := set(names) & set(self.primary_key):
            raise ValueError(f"key columns cannot be dropped: {sorted(key_columns)}")
        return self.versions.drop_columns(*names)

    def changes(self, old_version: int, new_version: int | None = None) -> DataFrame:
        """Return the rows inserted, deleted and updated between two versions, comparing only common columns."""
        before = self.read(old_version)
        after = self.read(new_version)
        key = self.primary_key
        common_columns = [
            name for name in after.columns if name in before.columns and name not in key
        ]
        return diff_snapshots(before, after, key, common_columns)
