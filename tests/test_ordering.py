"""Tests comparing order-dependent operators with plain Python on skewed data (one group has most of the rows)."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tablemill.operators.changes import as_of_join
from tablemill.operators.ordering import (
    add_row_number,
    add_group_row_number,
    add_running_totals,
    top_k_per_group,
)
from tablemill.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    group_quantiles,
)
from tests.support import assert_rows, plan, rows

rng = random.Random(1)
ROWS = [
    (rng.choice(["hot"] * 6 + ["a", "b", None]), key, rng.choice([None, *range(-3, 9)]))
    for key in rng.sample(range(1000), 300)
]


@pytest.fixture(params=["one slice", "many slices"])
def table(request, frame):
    if request.param == "many slices":
        request.getfixturevalue("as_if_large")
    return frame("g string, key int, x int", ROWS)


def _up_to(group, max_key):
    return [row for row in ROWS if row[0] == group and row[1] <= max_key]


def test_add_row_number(table):
    expected = [
        (*row, row_number)
        for row_number, row in enumerate(sorted(ROWS, key=lambda row: -row[1]))
    ]
    assert_rows(add_row_number(table, [F.desc("key")], start=0), expected)
    assert add_row_number(table.filter("key < 0"), ["key"]).isEmpty()


def test_add_group_row_number(table):
    expected = [
        (*row, len(_up_to(*row[:2])), len(_up_to(row[0], math.inf))) for row in ROWS
    ]
    assert_rows(add_group_row_number(table, ["g"], ["key"], size="size"), expected)


def test_add_running_totals(table):
    def running_total(group, max_key):
        return sum(x or 0 for _, _, x in _up_to(group, max_key))

    expected = [
        (*row, running_total(*row[:2]), running_total(row[0], math.inf)) for row in ROWS
    ]
    assert_rows(add_running_totals(table, ["g"], ["key"], ["x"]), expected)


def test_skewed_group_is_split_across_partitions(frame, as_if_large):
    numbered_df = add_row_number(frame("g string, key int, x int", ROWS), ["g", "key"])
    assert (
        max(
            count
            for _, count in rows(numbered_df.groupBy(F.spark_partition_id()).count())
        )
        < len(ROWS) / 4
    )


def test_exact_quantiles(table):
    values_by_group = {
        g: sorted(x for _, _, x in _up_to(g, math.inf) if x is not None)
        for g, _, _ in ROWS
    }
    expected = [
        (g, *(xs[math.ceil(q * len(xs)) - 1] for q in QUARTILES.values()))
        for g, xs in values_by_group.items()
    ]
    assert_rows(group_quantiles(table, ["g"], "x", QUARTILES), expected)
    median = statistics.median(key for _, key, _ in ROWS)
    assert_rows(
        group_quantiles(table, [], "key", {"median": 0.5}, midpoint=True), [(median,)]
    )


def test_approximate_quantiles_of_all_null_or_empty_column(frame):
    assert rows(approximate_quantiles(frame("x int", [(None,)]), ["x"], [0.5])) == [
        ("x", 0, None)
    ]
    assert rows(approximate_quantiles(frame("x int", []), ["x"], [0.5])) == [
        ("x", 0, None)
    ]


def test_approximate_quantiles_stay_within_rank_error_on_skewed_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr("tablemill.operators.quantiles.TASKS_PER_SKETCH", 3)
    values = [x for x in range(80_000) if x < 20_000 or x % 40 == 0]
    probabilities = [0.0, 0.1, 0.5, 0.95, 1.0]
    df = spark.range(80_000, numPartitions=16).filter("id < 20000 OR id % 40 = 0")
    [(_, count, estimates)] = rows(
        approximate_quantiles(df, ["id"], probabilities, rank_error=0.01)
    )
    assert count == len(values)
    assert [values.index(estimate) / count for estimate in estimates] == pytest.approx(
        probabilities, abs=0.01
    )


def test_top_k_per_group_applies_partial_limit_before_shuffle(table):
    top_k_df = top_k_per_group(table, ["g"], ["key"], 2)
    assert "row_number(), 2, Partial" in plan(top_k_df)
    assert_rows(
        top_k_df, [(*row, rank) for row in ROWS if (rank := len(_up_to(*row[:2]))) <= 2]
    )


def test_as_of_join(table, frame):
    history = [
        (
            rng.choice(["hot", "hot", "a", None]),
            rng.choice([None, 0, 3, 3, 7]),
            tiebreaker,
        )
        for tiebreaker in range(40)
    ]

    def get_entry_as_of(group, time):
        entries = [
            entry[1:] for entry in history if None not in entry and entry[0] == group
        ]
        return max(
            (entry for entry in entries if time is not None and entry[0] <= time),
            default=(None, None),
        )

    joined_df = as_of_join(
        table,
        frame("g string, since int, tie int", history),
        ["g"],
        "x",
        ["since", "tie"],
    )
    assert_rows(joined_df, [(*row, *get_entry_as_of(row[0], row[2])) for row in ROWS])
