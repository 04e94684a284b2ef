"""Aggregate purchase lines into baskets: sorted arrays of distinct items in the ``items`` column.

Lines are partially aggregated before the shuffle. Regardless of line count, each customer produces at most one
row per calendar day, and basket size is bounded by the size of the catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null, total
from tablemill.operators.joins import broadcast_if_small
from tablemill.operators.ordering import add_row_number

WINDOW_DAYS = 60


def collect_baskets(
    lines_df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    quantity_col: str | None = None,
) -> DataFrame:
    """Return one basket per group, with the total ``quantity`` if ``quantity_col`` is given.

    Group by customer for lifetime baskets, or by customer and date for visits. Lines with a null grouping key
    or item are ignored.
    """
    agg_exprs = [F.sort_array(F.collect_set(item_col)).alias("items")]
    if quantity_col:
        agg_exprs.append(total(quantity_col).alias("quantity"))
    return (
        lines_df.filter(all_not_null([*group_cols, item_col]))
        .groupBy(*group_cols)
        .agg(*agg_exprs)
    )


def _with_neighbouring_visits(
    visits_df: DataFrame, customer_col: str, date_col: str, days: int
) -> DataFrame:
    customer_window = Window.partitionBy(customer_col).orderBy("_day")
    return (
        visits_df.withColumn("_day", F.unix_date(date_col))
        .withColumns(
            {
                "gap_days": F.col("_day") - F.lag("_day").over(customer_window),
                "_ahead": F.collect_list("items").over(
                    customer_window.rangeBetween(0, days)
                ),
            }
        )
        .drop("_day")
    )


def _distinct_items(baskets_col: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(baskets_col)))


def add_lookahead_features(
    visits_df: DataFrame, customer_col: str, date_col: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Add per-customer recency and lookahead features to each visit.

    Adds ``gap_days`` since the previous visit, ``is_recent`` (a gap below ``days``), and ``items_ahead`` and
    ``visits_ahead`` over the window from the visit date through ``days`` later, inclusive.
    """
    return (
        _with_neighbouring_visits(visits_df, customer_col, date_col, days)
        .withColumns(
            {
                "is_recent": F.coalesce(F.col("gap_days") < days, F.lit(False)),
                "items_ahead": _distinct_items("_ahead"),
                "visits_ahead": F.size("_ahead"),
            }
        )
        .drop("_ahead")
    )


def build_forward_baskets(
    visits_df: DataFrame, customer_col: str, date_col: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Build a basket for each customer's first visit and each visit at least ``days`` after the previous one.

    A basket covers the visit date through ``days`` later; ``item_count`` sums the item counts of its visits.
    This is not sessionization: by default, visits on days 0, 50 and 100 produce one basket that excludes day 100,
    and visits on days 0 and 60 produce two that both include day 60.
    """
    start_visits_df = _with_neighbouring_visits(
        visits_df, customer_col, date_col, days
    ).filter(F.col("gap_days").isNull() | (F.col("gap_days") >= days))
    return start_visits_df.select(
        customer_col,
        date_col,
        _distinct_items("_ahead").alias("items"),
        F.size(F.flatten("_ahead")).cast("bigint").alias("item_count"),
    )


def build_incidence_matrix(
    lines_df: DataFrame,
    customer_col: str,
    item_col: str,
    quantity_col: str | None = None,
) -> DataFrame:
    """Build a sparse customer-by-item matrix from each customer's full purchase history.

    ``basket_id`` is the one-based customer index, ``positions`` lists the zero-based column indices of the
    customer's items, assigned in item order, and ``width`` is the number of matrix columns.
    """
    lines_df = lines_df.filter(all_not_null([customer_col, item_col]))
    item_index_df = add_row_number(
        lines_df.select(item_col).distinct(), [item_col], "_column", start=0
    )
    item_index_df = item_index_df.withColumn("_column", F.col("_column").cast("int"))
    indexed_df = lines_df.join(broadcast_if_small(item_index_df), item_col)
    baskets_df = collect_baskets(
        indexed_df, [customer_col], "_column", quantity_col
    ).withColumnRenamed("items", "positions")
    return add_row_number(baskets_df, [customer_col], "basket_id").withColumn(
        "width", F.lit(item_index_df.count())
    )
