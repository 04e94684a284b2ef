"""Versioned Parquet tables with time travel.

Each write goes to a new directory, called a *segment*. A version is committed by then writing a small JSON
manifest that lists the table's segments, so partial writes are never visible. Files are never modified
in place or deleted. Concurrent writers are not supported.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta
from functools import reduce
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablemill.functions.columns import to_column
from tablemill.sources import storage
from tablemill.sources.files import create_local_dataframe, read_parquet, write_parquet
from tablemill.workspace import generate_unique_name

SchemaChangeMode = Literal["refuse", "merge", "replace"]

MAX_SEGMENTS = 16


class SchemaChangeError(ValueError):
    """Raised when a write would make a schema change that is not allowed."""


class UnknownVersionError(LookupError):
    """Raised when the requested version never existed or has expired."""


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, consistent with all timestamps in these tables."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Version:
    """Snapshot of a table's metadata after a commit.

    ``segments`` maps segment names to row counts, oldest first. ``dropped`` lists dropped columns still in their files.
    """

    number: int
    committed_at: datetime
    operation: str
    schema: StructType
    partition_by: list[str]
    segments: dict[str, int]
    dropped: list[str]
    properties: dict[str, Any]

    @property
    def row_count(self) -> int:
        return sum(self.segments.values())

    def to_record(self) -> dict[str, Any]:
        return {
            **vars(self),
            "committed_at": self.committed_at.isoformat(),
            "schema": self.schema.jsonValue(),
        }

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Version:
        committed_at = datetime.fromisoformat(record["committed_at"])
        return cls(
            **{
                **record,
                "committed_at": committed_at,
                "schema": StructType.fromJson(record["schema"]),
            }
        )


_EMPTY_VERSION = Version(-1, datetime.min, "", StructType(), [], {}, [], {})


class VersionedTable:
    """A table that can be read at its latest version, at a specific version or as of a timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def exists(self) -> bool:
        return storage.exists(self.spark, self._record_path(0))

    def version(
        self, number: int | None = None, as_of: datetime | None = None
    ) -> Version:
        """Return version ``number``, the last version committed at or before ``as_of`` (UTC), or the latest."""
        if number is not None and as_of is not None:
            raise ValueError("give a version number or a time, not both")
        numbers = self._numbers()
        if as_of is not None:
            numbers = numbers[
                : bisect_right(numbers, as_of, key=lambda n: self._load(n).committed_at)
            ]
        if not numbers or not (number is None or number in numbers):
            error_suffix = (
                f" at {as_of}" if as_of else "" if number is None else f" {number}"
            )
            raise UnknownVersionError(f"{self.path} has no version{error_suffix}")
        return self._load(numbers[-1] if number is None else number)

    def read(
        self, version: int | None = None, as_of: datetime | None = None
    ) -> DataFrame:
        snapshot = self.version(version, as_of)
        return self.read_segments(snapshot, snapshot.segments)

    def read_segments(self, version: Version, segments: Iterable[str]) -> DataFrame:
        """Read the given segments of a version. Columns added after a segment was written are null for its rows."""
        paths = [self.segment_path(segment) for segment in segments]
        # Spark's partition discovery supports only one root path per scan.
        scans = [[path] for path in paths] if version.partition_by else [paths]
        return reduce(
            DataFrame.unionByName,
            (read_parquet(self.spark, scan, version.schema) for scan in scans),
        )

    def segment_path(self, segment: str) -> str:
        return storage.join(self.path, "data", segment)

    def history(self) -> DataFrame:
        """Return one row per version with its number, commit timestamp, operation, row count and columns."""
        versions = map(self._load, self._numbers())
        return create_local_dataframe(
            self.spark,
            [
                (v.number, v.committed_at, v.operation, v.row_count, v.schema.names)
                for v in versions
            ],
            "version int, committed_at timestamp_ntz, operation string, row_count bigint, columns array<string>",
        )

    def write(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] | None = None,
        schema_change: SchemaChangeMode = "refuse",
        operation: str = "write",
        properties: Mapping[str, Any] | None = None,
    ) -> Version:
        """Overwrite the table with ``df`` in a new version, retaining partitioning and properties unless overridden.

        Schema changes are rejected by default. With ``"merge"``, new columns are added and missing columns
        are filled with nulls. With ``"replace"``, the table adopts the schema of ``df``.
        """
        previous = self.version() if self.exists() else _EMPTY_VERSION
        if previous is not _EMPTY_VERSION:
            df = _align_to_schema(df, previous.schema, schema_change)
        partition_by = (
            previous.partition_by if partition_by is None else list(partition_by)
        )
        segment, schema, row_count = self._write_segment(df, partition_by)
        return self._publish(
            previous,
            operation,
            schema=schema,
            partition_by=partition_by,
            segments={segment: row_count},
            dropped=[],
            properties={**previous.properties, **(properties or {})},
        )

    def append(
        self, df: DataFrame, *, schema_change: SchemaChangeMode = "refuse"
    ) -> Version:
        """Append rows without rewriting existing data. An empty append to an existing table creates no new version."""
        if schema_change == "replace":
            raise ValueError(
                "an append keeps the earlier rows, so it cannot replace the schema"
            )
        if not self.exists():
            return self.write(df, operation="append")
        previous = self.version()
        if readded := set(df.columns) & set(previous.dropped):
            raise SchemaChangeError(
                f"earlier files still hold the dropped {sorted(readded)}; rewrite the table first"
            )
        segment, schema, row_count = self._write_segment(
            _align_to_schema(df, previous.schema, schema_change), previous.partition_by
        )
        if not row_count:
            return previous
        return self._publish(
            previous,
            "append",
            schema=schema,
            segments={**previous.segments, segment: row_count},
        )

    def merge_small_segments(
        self, max_segments: int = MAX_SEGMENTS, keep_oldest: int = 0
    ) -> Version:
        """Compact the newest segments into one when the segment count exceeds ``max_segments``.

        An older segment is included only if it is no larger than the newer ones combined, so each row is
        rewritten a logarithmic number of times over the table's lifetime.
        """
        previous = self.version()
        if len(previous.segments) <= max(max_segments, keep_oldest + 1):
            return previous
        retained = dict(previous.segments)
        to_merge = dict([retained.popitem(), retained.popitem()])
        while len(retained) > keep_oldest and next(reversed(retained.values())) <= sum(
            to_merge.values()
        ):
            to_merge.update([retained.popitem()])
        return self._replace(
            previous,
            retained,
            self.read_segments(previous, to_merge).hint("rebalance"),
            "merge segments",
        )

    def _replace(
        self,
        previous: Version,
        retained: Mapping[str, int],
        df: DataFrame,
        operation: str,
    ) -> Version:
        """Commit a version with only the ``retained`` segments and a new one for ``df``, named after the operation."""
        segment, _, row_count = self._write_segment(
            df, previous.partition_by, operation.split()[0]
        )
        return self._publish(
            previous, operation, segments={**retained, segment: row_count}
        )

    def drop_columns(self, *columns: str) -> Version:
        """Drop columns in a metadata-only commit, without rewriting data files."""
        previous = self.version()
        droppable_cols = set(previous.schema.names) - set(previous.partition_by)
        if invalid_cols := set(columns) - droppable_cols:
            raise SchemaChangeError(
                f"unknown or partition columns cannot be dropped: {sorted(invalid_cols)}"
            )
        schema = StructType(
            [field for field in previous.schema if field.name not in columns]
        )
        return self._publish(
            previous,
            "drop columns",
            schema=schema,
            dropped=[*previous.dropped, *columns],
        )

    def _write_segment(
        self, df: DataFrame, partition_by: Sequence[str], prefix: str = "segment"
    ) -> tuple[str, StructType, int]:
        segment = generate_unique_name(prefix)
        written_df = write_parquet(df, self.segment_path(segment), partition_by)
        return segment, written_df.schema, written_df.count()

    def _publish(self, previous: Version, operation: str, **changes: Any) -> Version:
        # Keep commit timestamps strictly increasing, even if the clock moves back, so each identifies one version.
        committed_at = max(utc_now(), previous.committed_at + timedelta(microseconds=1))
        changes |= {
            "number": previous.number + 1,
            "committed_at": committed_at,
            "operation": operation,
        }
        version = replace(previous, **changes)
        storage.write_json_atomic(
            self.spark, self._record_path(version.number), version.to_record()
        )
        return version

    def _record_path(self, number: int) -> str:
        return storage.join(self.path, "versions", f"{number:010d}.json")

    def _numbers(self) -> range:
        """Return all version numbers. They are contiguous, so exponential search avoids listing the full history."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self.spark, self._record_path(number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return range(
            bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_missing)
        )

    def _load(self, number: int) -> Version:
        return Version.from_record(
            storage.read_json(self.spark, self._record_path(number))
        )


def _align_to_schema(
    df: DataFrame, schema: StructType, schema_change: SchemaChangeMode
) -> DataFrame:
    """Validate ``df`` against the table schema and align its columns according to the ``schema_change`` mode."""
    if schema_change == "replace":
        return df
    table_types = {field.name: field.dataType.simpleString() for field in schema}
    input_types = dict(df.dtypes)
    type_mismatches = [
        name
        for name in input_types
        if table_types.get(name, input_types[name]) != input_types[name]
    ]
    added = [name for name in input_types if name not in table_types]
    missing = [name for name in table_types if name not in input_types]
    if type_mismatches or (schema_change != "merge" and (added or missing)):
        raise SchemaChangeError(
            f"columns added: {added}, omitted: {missing}, of another type: {type_mismatches}"
        )
    null_cols = {name: F.lit(None).cast(schema[name].dataType) for name in missing}
    return df.withColumns(null_cols).select(*map(to_column, [*table_types, *added]))
