"""Row numbers, running totals and forward fill for groups of any size.

A plain window processes an entire group, or the entire table without ``partitionBy``, in a single task. These
operators range-partition the rows into evenly sized partitions instead. Each partition is processed independently,
and per-partition summary rows supply the offsets or carried values that later partitions need.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, constant
from tablemill.operators.joins import broadcast_if_small, null_safe_join
from tablemill.workspace import materialize, get_partition_count

_PARTITION_ID_COL = "_slice"
# monotonically_increasing_id stores the row position in this many low bits and the partition ID in the upper bits.
_POSITION_BITS = 33


def add_row_number(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str = "place",
    start: int = 1,
) -> DataFrame:
    """Add consecutive global row numbers sorted by ``order_by``, which should have no ties."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partitioned = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    num_partitions = get_partition_count(partitioned)
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = (
        dict(partitioned.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = list(
        accumulate(
            (partition_sizes.get(i, 0) for i in range(num_partitions)), initial=start
        )
    )
    position = F.col(output_col).bitwiseAND(2**_POSITION_BITS - 1)
    return partitioned.withColumn(
        output_col, F.get(constant(offsets, "array<bigint>"), partition_id) + position
    )


def add_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "place",
    size: str | None = None,
) -> DataFrame:
    """Number each group's rows from 1, sorted by ``order_by``. ``size`` names an optional group row count column."""
    numbered = add_row_number(df, [*by, *order_by], output_col)
    group_stats = numbered.groupBy(*by).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("_size")
    )
    ranked = null_safe_join(numbered, broadcast_if_small(materialize(group_stats)), by)
    ranked = ranked.withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
    return (
        ranked.drop("_first").withColumnRenamed("_size", size)
        if size
        else ranked.drop("_first", "_size")
    )


def _range_partition(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Range boundaries are sampled, so materialize the result to keep partition assignments stable on reuse.
    return materialize(
        df.repartitionByRange(*order_by).withColumn(
            _PARTITION_ID_COL, F.spark_partition_id()
        )
    )


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``<column>_so_far``, the group's cumulative sum including the current row, and ``<column>_total``.

    Nulls count as 0. ``by`` may be empty, and ``order_by`` should have no ties within a group.
    """
    partitioned = _range_partition(df, [*by, *order_by])
    amounts = {name: F.coalesce(name, F.lit(0)) for name in columns}
    partition_window = Window.partitionBy(_PARTITION_ID_COL, *by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_sums = partitioned.withColumns(
        {
            f"{name}_so_far": F.sum(amounts[name]).over(running_window)
            for name in columns
        }
    )
    if get_partition_count(partitioned) <= 1:
        full_partition_window = partition_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {
            f"{name}_total": F.sum(amounts[name]).over(full_partition_window)
            for name in columns
        }
        return local_sums.withColumns(totals).drop(_PARTITION_ID_COL)

    group_window = Window.partitionBy(*by).orderBy(_PARTITION_ID_COL)
    full_group_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partition_sums = partitioned.groupBy(_PARTITION_ID_COL, *by).agg(
        *(F.sum(amounts[name]).alias(name) for name in columns)
    )
    offsets = partition_sums.select(
        _PARTITION_ID_COL,
        *by,
        *(
            (F.sum(name).over(group_window) - F.col(name)).alias(f"_before_{name}")
            for name in columns
        ),
        *(
            F.sum(name).over(full_group_window).alias(f"{name}_total")
            for name in columns
        ),
    )
    return (
        null_safe_join(
            local_sums,
            broadcast_if_small(materialize(offsets)),
            [_PARTITION_ID_COL, *by],
        )
        .withColumns(
            {
                f"{name}_so_far": F.col(f"{name}_so_far") + F.col(f"_before_{name}")
                for name in columns
            }
        )
        .drop(_PARTITION_ID_COL, *(f"_before_{name}" for name in columns))
    )


def forward_fill(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill nulls in ``column`` with the group's previous non-null value, sorted by ``order_by`` ascending."""
    partitioned = _range_partition(df, [*by, *order_by])
    running_window = (
        Window.partitionBy(_PARTITION_ID_COL, *by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    locally_filled = partitioned.withColumn(
        column, F.last(column, ignorenulls=True).over(running_window)
    )

    # Only a partition's last non-null value can carry over to a group that continues in later partitions, so
    # one row per partition is enough.
    sort_key = F.when(F.col(column).isNotNull(), F.struct(*by, *order_by))
    last_values = partitioned.groupBy(_PARTITION_ID_COL).agg(
        F.max_by(F.struct(*by, column), sort_key).alias("_last")
    )
    preceding_window = Window.orderBy(_PARTITION_ID_COL).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carryover = last_values.select(
        _PARTITION_ID_COL,
        F.last("_last", ignorenulls=True).over(preceding_window).alias("_last"),
    )
    carryover = carryover.select(_PARTITION_ID_COL, "_last.*").withColumnRenamed(
        column, "_handed_over"
    )
    return (
        null_safe_join(
            locally_filled, F.broadcast(carryover), [_PARTITION_ID_COL, *by], "left"
        )
        .withColumn(column, F.coalesce(column, "_handed_over"))
        .drop(_PARTITION_ID_COL, "_handed_over")
    )


def top_k_per_group(
    df: DataFrame,
    by: Sequence[ColumnOrName],
    order_by: Sequence[ColumnOrName],
    k: int,
    output_col: str = "place",
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1.

    For ``k`` up to 1,000 Spark applies the limit before the shuffle, so a large group shuffles only ``k`` rows per task.
    """
    return df.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(F.col(output_col) <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by`` values. Nulls rank lowest."""
    return top_k_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_place"
    ).drop("_place")
