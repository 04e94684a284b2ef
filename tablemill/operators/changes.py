"""Change tracking for keyed tables: key validation, upserts, snapshot diffs and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import all_of, all_not_null, to_column
from tablemill.operators.ordering import forward_fill


def find_key_violations(
    df: DataFrame, keys: Sequence[str], identity: str | None = None
) -> DataFrame:
    """Return keys that contain a null (``problem`` is "null_key") or are duplicated ("repeat"), with ``row_count``.

    If ``identity`` names a record identifier column, ``records`` counts its distinct values, and a key shared by
    different records is reported as "conflict" instead of "repeat".
    """
    agg_exprs = [F.count("*").alias("row_count")]
    violation = F.when(~all_not_null(keys), "null_key")
    if identity:
        agg_exprs.append(F.count_distinct(identity).alias("records"))
        violation = violation.when(F.col("records") > 1, "conflict")
    invalid_df = (
        df.groupBy(*keys)
        .agg(*agg_exprs)
        .filter(~all_not_null(keys) | (F.col("row_count") > 1))
    )
    return invalid_df.select(
        *keys,
        violation.otherwise("repeat").alias("problem"),
        *invalid_df.columns[len(keys) :],
    )


def _join_snapshots(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join on ``keys``, with each side's non-key columns in a struct that is null if the row is absent."""

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_cols = (to_column(name) for name in df.columns if name not in keys)
        return df.select(
            *keys, F.struct(F.lit(True).alias("_present"), *value_cols).alias(side)
        )

    return pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )


def _case_by_presence(only_new: str, only_old: str, both: str | Column) -> Column:
    return (
        F.when(F.col("old").isNull(), only_new)
        .when(F.col("new").isNull(), only_old)
        .otherwise(both)
    )


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Merge ``updates_df`` into ``target_df``. Both must have unique, non-null keys.

    For matched rows, columns in ``updates_df`` overwrite the target, even with nulls, and other columns are
    preserved. New keys are inserted and new columns are added to the schema.
    """

    def merge_column(name: str) -> Column:
        old, new = F.col("old")[name], F.col("new")[name]
        if name not in updates_df.columns:
            return old
        return (
            F.when(F.col("new").isNull(), old).otherwise(new)
            if name in target_df.columns
            else new
        )

    output_cols = dict.fromkeys([*target_df.columns, *updates_df.columns])
    return _join_snapshots(target_df, updates_df, keys).select(
        *(
            to_column(name) if name in keys else merge_column(name).alias(name)
            for name in output_cols
        )
    )


def classify_upsert_outcomes(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``outcome`` of ``upsert`` for each key: "inserted", "kept" or "updated"."""
    joined_df = _join_snapshots(target_df.select(*keys), updates_df.select(*keys), keys)
    return joined_df.select(
        *keys, _case_by_presence("inserted", "kept", "updated").alias("outcome")
    )


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    keep_unchanged: bool = False,
) -> DataFrame:
    """Return the keys that changed between two snapshots, comparing ``columns`` with null-safe equality.

    ``change_type`` is "insert", "delete", "update" or, with ``keep_unchanged``, "unchanged". Each column appears as
    ``old_<column>`` and ``new_<column>``.
    """
    joined_df = _join_snapshots(
        old_df.select(*keys, *columns), new_df.select(*keys, *columns), keys
    )
    return classify_changes(joined_df, keys, columns, keep_unchanged)


def classify_changes(
    joined_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    keep_unchanged: bool = False,
) -> DataFrame:
    """Like ``diff_snapshots``, for already joined rows with ``old`` and ``new`` structs that are null if absent."""
    before, after = F.col("old"), F.col("new")
    is_equal = all_of(before[name].eqNullSafe(after[name]) for name in columns)
    changes_df = joined_df.filter(before.isNotNull() | after.isNotNull()).select(
        *keys,
        _case_by_presence(
            "insert", "delete", F.when(is_equal, "unchanged").otherwise("update")
        ).alias("change_type"),
        *(
            F.col(side)[name].alias(f"{side}_{name}")
            for name in columns
            for side in ("old", "new")
        ),
    )
    return (
        changes_df
        if keep_unchanged
        else changes_df.filter(F.col("change_type") != "unchanged")
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    history_order_cols: Sequence[str],
) -> DataFrame:
    """Left join each row to the latest ``history_df`` record for its key at or before the row's ``time_col``.

    ``history_order_cols`` is the history's time column followed by any tie-breakers. Rows with no match, or with
    a null key or time, get nulls. This uses a union and forward fill instead of a range join, so the work stays
    linear even when a key is heavily skewed on both sides.
    """
    value_cols = [name for name in history_df.columns if name not in keys]
    if conflicting_cols := set(value_cols) & set(df.columns):
        raise ValueError(f"both sides have the columns {sorted(conflicting_cols)}")
    right_df = history_df.filter(all_not_null([*keys, history_order_cols[0]])).select(
        *keys,
        F.col(history_order_cols[0]).alias("_time"),
        F.lit(False).alias("_is_row"),
        F.struct(*history_order_cols).alias("_tie"),
        F.struct(*value_cols).alias("_entry"),
    )
    left_df = df.withColumns({"_time": F.col(time_col), "_is_row": F.lit(True)})
    combined_df = left_df.unionByName(right_df, allowMissingColumns=True)
    filled_df = forward_fill(combined_df, keys, ["_time", "_is_row", "_tie"], "_entry")
    return filled_df.filter("_is_row").select(*df.columns, "_entry.*")
