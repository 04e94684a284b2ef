"""Join helpers that handle skewed keys and inputs too large to fit in memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import all_of, to_column, total

BROADCAST_BYTES = 16 * 2**20
MAX_PRUNING_KEYS = 10_000
LARGE_TABLE_ROWS = 1_000_000

# Per-row overhead in a broadcast hash table, excluding the column values.
_ROW_OVERHEAD_BYTES = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that treats null keys as equal, as ``groupBy`` does."""
    if not keys:
        raise ValueError("a join needs at least one key")
    right_aliases = {key: f"_right_{i}" for i, key in enumerate(keys)}
    join_condition = all_of(
        to_column(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition, how).drop(
        *right_aliases.values()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it is small enough to broadcast.

    Spark's own size estimate ignores filter selectivity and the number of rows an ``explode`` produces.
    """
    row_bytes = (
        F.octet_length(F.struct("*").cast("string"))
        + 8 * len(df.columns)
        + _ROW_OVERHEAD_BYTES
    )
    return df.agg(total(row_bytes)).first()[0] <= BROADCAST_BYTES


def find_broadcast_cutoff(df: DataFrame, count_col: str) -> int:
    """Return a cutoff such that the rows with a higher ``count_col`` fit in a broadcast, or 0 if all rows fit.

    Counts must be positive. They are bucketed by powers of two, so at most 64 rows are collected for any input size.
    """
    row_bytes = (
        F.octet_length(F.struct("*").cast("string"))
        + 8 * len(df.columns)
        + _ROW_OVERHEAD_BYTES
    )
    buckets = df.groupBy(F.floor(F.log2(count_col))).agg(
        F.max(count_col), F.sum(row_bytes)
    )
    remaining_bytes = BROADCAST_BYTES
    for _, max_count, bucket_bytes in sorted(buckets.collect(), reverse=True):
        remaining_bytes -= bucket_bytes
        if remaining_bytes < 0:
            return max_count
    return 0


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size of ``df`` is small enough, otherwise a sort-merge join hint.

    Adaptive query execution handles key skew in the latter. Measuring costs an extra scan, so pass materialized data.
    """
    return F.broadcast(df) if fits_broadcast(df) else df.hint("merge")


def prefilter_lookup_table(
    lookup: DataFrame, lookup_row_count: int, left: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter a large lookup table to avoid shuffling all of it when only a few keys are needed.

    The left side of a left join cannot be broadcast, but its join keys can, to filter the lookup table during its scan.
    """
    if lookup_row_count < LARGE_TABLE_ROWS or left.isStreaming:
        return lookup
    left_keys = left.select(*keys)
    return (
        lookup.join(F.broadcast(left_keys), list(keys), "left_semi")
        if fits_broadcast(left_keys)
        else lookup
    )


def prune_to_keys(
    facts: DataFrame, column: str, keys: DataFrame, limit: int = MAX_PRUNING_KEYS
) -> DataFrame:
    """Filter ``facts`` to the rows whose ``column`` value appears in the single-column DataFrame ``keys``.

    Up to ``limit`` keys are inlined as an IN predicate, which prunes partitions and row groups regardless of the
    downstream join strategy. Larger key sets fall back to a semi join.
    """
    keys = keys.toDF(column).distinct()
    values = [row[0] for row in keys.take(limit + 1)]
    if len(values) > limit:
        return facts.join(keys, column, "left_semi").select(
            *map(to_column, facts.columns)
        )
    return facts.filter(to_column(column).isin(values))


def range_join(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    start_col: str,
    date_col: str,
    days: int,
) -> DataFrame:
    """Join anchors to events on ``keys`` where ``date_col`` is 0 to ``days`` days after ``start_col``, inclusive.

    Dates are bucketed by the range length, and the bucket becomes part of the join key. Each anchor then matches
    at most two buckets, and a key with a long history is distributed across many tasks.
    """

    def to_bucket(day: Column) -> Column:
        return F.floor(F.unix_date(day) / (days + 1))

    range_start = F.col(start_col)
    range_end = F.date_add(start_col, days)
    bucketed_anchors = anchors.withColumn(
        "_span", F.explode(F.sequence(to_bucket(range_start), to_bucket(range_end)))
    )
    joined = bucketed_anchors.join(
        events.withColumn("_span", to_bucket(F.col(date_col))), [*keys, "_span"]
    )
    return joined.filter(F.col(date_col).between(range_start, range_end)).drop("_span")
