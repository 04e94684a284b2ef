"""Incremental update planning to keep an embedding index in sync with its source table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import constant
from tablemill.functions.text import is_not_blank
from tablemill.operators.changes import diff_snapshots

_ACTION_BY_CHANGE_TYPE = {
    "insert": "add",
    "update": "reencode",
    "delete": "drop",
    "unchanged": "keep",
}


def plan_index_actions(
    indexed_df: DataFrame, current_df: DataFrame, key: str, text: str
) -> DataFrame:
    """Return an ``index_action`` ("add", "reencode", "drop" or "keep") for each key with text in either snapshot.

    ``text_to_encode`` is populated only for "add" and "reencode". Null and blank texts are never indexed.
    """
    old_df, new_df = (df.filter(is_not_blank(text)) for df in (indexed_df, current_df))
    change_type = F.col("change_type")
    return diff_snapshots(old_df, new_df, [key], [text], keep_unchanged=True).select(
        key,
        F.element_at(
            constant(_ACTION_BY_CHANGE_TYPE, "map<string,string>"), change_type
        ).alias("index_action"),
        F.when(change_type.isin("insert", "update"), F.col(f"new_{text}")).alias(
            "text_to_encode"
        ),
    )
