"""Tests for cleaning, profiling, splitting and encoding on small DataFrames with edge cases."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from tablemill.operators import cleaning, encoding, joins, profiling, splitting
from tests.support import assert_rows, plan, rows


def test_coerce_types_returns_null_for_failed_casts(frame):
    df = frame(
        "n string, flag string, big double",
        [(" 3 ", "Yes", 1e30), ("3.5", "maybe", -2.9)],
    )
    coerced_df = cleaning.coerce_types(
        df, {"n": "int", "flag": "boolean", "big": "int"}
    )
    assert rows(coerced_df) == [(3, True, None), (None, None, -2)]


def test_filter_by_range_excludes_lower_bound_and_includes_upper_bound(frame):
    df = frame("x int", [(-1,), (0,), (5,), (6,), (None,)])
    assert rows(cleaning.filter_by_range(df, "x", above=0, up_to=5)) == [(5,)]
    assert rows(cleaning.filter_by_range(df, "x", above=5, keep_null=True)) == [
        (6,),
        (None,),
    ]


def test_drop_rare_categories_requires_low_frequency_and_low_mean(frame):
    df = frame(
        "g string, x int", [("a", 1), ("b", 99), ("c", 1), (None, 1), *[("d", 1)] * 6]
    )
    assert set(rows(cleaning.drop_rare_categories(df, "g", "x", 2, 0.2, 20))) == set(
        rows(df)
    ) - {("a", 1)}
    assert (
        cleaning.drop_rare_categories(
            df, "g", "x", 2, max_share=0.1, max_mean=20
        ).count()
        == 10
    )


def test_sparse_columns_and_rows(frame):
    df = frame(
        "a int, b int, c int",
        [(1, 1, 1), (1, 1, 1), (1, 1, None), (1, None, None), (None, None, None)],
    )
    assert cleaning.find_sparse_columns(df, share=0.6) == ["c"]
    assert cleaning.find_sparse_columns(df, nulls=2) == ["b", "c"]
    assert cleaning.find_sparse_columns(df.limit(0), share=0.6) == []
    assert [
        cleaning.drop_sparse_rows(df, threshold).count() for threshold in (0.25, 0.5, 1)
    ] == [4, 3, 2]


def test_fill_by_type(frame):
    df = frame("n int, kept int, flag boolean, text string", [(None,) * 4])
    assert rows(
        cleaning.fill_by_type(df, {NumericType: 0, BooleanType: False}, ["kept"])
    ) == [(0, None, False, None)]


def test_summarize_handles_single_value_and_large_mean(frame):
    df = frame(
        "one int, large double", [(7, 1e12 + 1), (None, 1e12 + 2), (None, 1e12 + 3)]
    )
    summary_df = profiling.summarize(df, df.columns).select(
        "column_name", "value_count", "deviation", "median"
    )
    assert_rows(summary_df, [("one", 1, None, 7.0), ("large", 3, 1.0, 1e12 + 2)])


def test_profile_handles_all_null_and_signed_zero_columns(frame):
    df = frame(
        "`no.values` int, zero double, text string",
        [(None, 0.0, ""), (None, -0.0, "👍ñ"), (None, 1.0, "")],
    )
    assert_rows(
        profiling.profile(df),
        [
            ("no.values", "int", 3, 0, None, None, None, 0),
            ("zero", "double", 0, 2, 0.0, 1.0, "0.0", 2),
            ("text", "string", 0, 2, 0.0, 2.0, "", 2),
        ],
    )


def test_histogram_includes_maximum_in_last_bin(frame):
    assert_rows(
        profiling.histogram(frame("x int", [(0,), (4,), (None,)]), "x", 2),
        [(0, 0, 2, 1), (1, 2, 4, 1)],
    )
    assert_rows(
        profiling.histogram(frame("x int", [(3,), (3,)]), "x", 2),
        [(0, 3, 3, 0), (1, 3, 3, 2)],
    )


def test_correlations_use_pairwise_complete_rows(frame):
    df = frame(
        "a double, b double, c double",
        [(0.1, 1, 6), (0.1, 2, 4), (0.1, 3, 2), (1e9, None, None)],
    )
    assert_rows(
        profiling.correlations(df, df.columns),
        [("a", "b", 3, None), ("a", "c", 3, None), ("b", "c", 3, -1.0)],
    )


def test_splits_and_keyed_samples_are_independent_of_partitioning(spark, as_if_large):
    df = spark.range(200).withColumn("g", F.when(F.col("id") > 20, "hot"))

    def split_and_sample(input_df):
        stratified_df = splitting.with_stratified_split(
            input_df, "id", ["g"], {"a": 0.7, "b": 0.3}
        )
        result_dfs = [
            stratified_df,
            splitting.with_split(input_df, "id"),
            splitting.sample_rows(input_df, 0.5, "id"),
        ]
        return [set(rows(result_df)) for result_df in result_dfs]

    assert split_and_sample(df) == split_and_sample(
        df.repartition(3).sortWithinPartitions(F.desc("id"))
    )


def test_ordinal_and_target_encoding_handle_unseen_and_null_categories(frame):
    train_df = frame(
        "g string, y int", [("b", 1), ("b", 3), ("a", 8), ("B", None), (None, 0)]
    )
    test_df = frame("g string", [("a",), ("b",), ("new",), (None,)])
    ordinal_encoded_df = encoding.apply_ordinal_encoding(
        test_df,
        encoding.fit_ordinal_encoding(train_df, "g", by_frequency=True),
        "code",
        unknown=3,
    )
    assert_rows(ordinal_encoded_df, [("a", 2), ("b", 0), ("new", 3), (None, 3)])
    target_encoded_df = encoding.apply_target_encoding(
        test_df, encoding.fit_target_encoding(train_df, "g", "y")
    )
    assert_rows(
        target_encoded_df,
        [("a", 1, 8.0), ("b", 2, 2.0), ("new", 0, 3.0), (None, 1, 0.0)],
    )


def test_broadcast_if_small_uses_measured_size(spark, as_if_large):
    fact_df = spark.range(1000)
    lookup_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(99))).alias("id")
    )
    assert "BroadcastHashJoin" in plan(
        fact_df.join(joins.broadcast_if_small(lookup_df.filter("id < 3")), "id")
    )
    assert "SortMergeJoin" in plan(
        fact_df.join(joins.broadcast_if_small(lookup_df), "id")
    )


@pytest.mark.parametrize("limit", [1, 10])
def test_prune_to_keys_returns_same_rows_above_and_below_key_limit(frame, limit):
    fact_df = frame("x int, key int", [(0, 1), (0, 2), (0, 3), (0, None)])
    keys_df = frame("k int", [(1,), (3,), (3,), (None,)])
    assert_rows(joins.prune_to_keys(fact_df, "key", keys_df, limit), [(0, 1), (0, 3)])


def test_range_join_bounds_are_inclusive(frame):
    days = [date(1969, 12, 20) + timedelta(offset) for offset in range(20)]
    anchors_df = frame(
        "key int, start date",
        [(key, day) for day in [*days[::3], None] for key in (1, None)],
    )
    events_df = frame(
        "key int, day date",
        [(key, day) for day in [*days, None] for key in (1, 2, None)],
    )
    expected = [
        (1, start, day)
        for start in days[::3]
        for day in days
        if 0 <= (day - start).days <= 4
    ]
    assert_rows(
        joins.range_join(anchors_df, events_df, ["key"], "start", "day", 4), expected
    )
