from collections import Counter
from datetime import date, timedelta
from fractions import Fraction
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablemill.operators import itemsets
from tablemill.operators.baskets import collect_baskets, build_forward_baskets
from tablemill.operators.itemsets import (
    apply_rules,
    generate_association_rules,
    mine_frequent_itemsets,
    label_rules,
)
from tablemill.operators.joins import find_broadcast_cutoff, fits_broadcast
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import materialize
from tests.support import assert_rows, rows, count_shuffled_rows

RULE_SCHEMA = "antecedent array<int>, consequent array<int>, confidence double"


@pytest.mark.parametrize(
    ("visits", "expected"),
    [
        ({0: "a", 50: "b", 100: "c"}, [(["a", "b"], 2)]),
        ({0: "a", 59: "b"}, [(["a", "b"], 2)]),
        ({0: "a", 60: "b"}, [(["a", "b"], 2), (["b"], 1)]),
        ({0: "a", 61: "b"}, [(["a"], 1), (["b"], 1)]),
        ({0: "aa", 10: "a"}, [(["a"], 2)]),
        ({0: "a", 40: [None], 80: "b"}, [(["a"], 1), (["b"], 1)]),
    ],
)
def test_forward_basket_window_boundaries(frame, visits, expected):
    lines = [
        (1, date(2024, 1, 1) + timedelta(day), item)
        for day, items in visits.items()
        for item in items
    ]
    daily_baskets = collect_baskets(
        frame("who int, day date, item string", lines), ["who", "day"], "item"
    )
    assert_rows(
        build_forward_baskets(daily_baskets, "who", "day").select(
            "items", "item_count"
        ),
        expected,
    )


def _mine_itemsets(spark, baskets, *args, **kwargs):
    baskets_df = create_local_dataframe(
        spark, [(sorted(basket),) for basket in baskets], "items array<int>"
    )
    return mine_frequent_itemsets(baskets_df, *args, **kwargs)


def _nonempty_subsets(items):
    return [
        subset
        for size in range(len(items))
        for subset in combinations(sorted(items), size + 1)
    ]


@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    baskets=st.lists(st.sets(st.integers(0, 5), max_size=4), max_size=20),
    support=st.sampled_from([0.0, 0.15, 0.25]),
    max_size=st.sampled_from([None, 2]),
    fan_out=st.sampled_from([0, 1, 16]),
)
def test_itemsets_and_rules_match_brute_force(
    spark, baskets, support, max_size, fan_out
):
    counts = Counter(
        subset
        for basket in baskets
        for subset in _nonempty_subsets(basket)
        if len(subset) <= (max_size or 9)
    )
    frequent_counts = {
        items: count
        for items, count in counts.items()
        if count >= Fraction(str(support)) * len(baskets)
    }
    itemsets = _mine_itemsets(spark, baskets, support, max_size, fan_out)
    assert_rows(
        itemsets.counts,
        [(list(items), count) for items, count in frequent_counts.items()],
    )

    expected = [
        (
            list(antecedent),
            sorted(set(items) - set(antecedent)),
            count / counts[antecedent],
        )
        for items, count in frequent_counts.items()
        for antecedent in _nonempty_subsets(items)[:-1]
        if 5 * count >= 2 * counts[antecedent]
    ]
    assert_rows(
        generate_association_rules(itemsets, 0.4).select(
            "antecedent", "consequent", "confidence"
        ),
        expected,
    )


def test_large_basket_is_counted_without_enumerating_subsets(spark):
    itemsets = _mine_itemsets(
        spark, [range(200), {1, 2, 3}, {1, 2, 3}, {1, 7}], min_support=0.75
    )
    assert_rows(
        itemsets.counts,
        [(list(items), 3 + (items == (1,))) for items in _nonempty_subsets({1, 2, 3})],
    )


@pytest.mark.parametrize(("fan_out", "room"), [(16, 10_000), (16, 0), (1, 10_000)])
def test_pair_pruning_preserves_all_frequent_itemsets(
    spark, monkeypatch, fan_out, room
):
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", room)
    # Pairs from {1, 2, 3} reach minimum support only via the large basket, which is not expanded when fan_out is 1.
    baskets = [
        {1, 2, 3},
        {4, 5, 6, 9},
        {4, 5, 6, 9},
        {1, 5, 10},
        {7},
        set(),
        range(1, 8),
    ]
    counts = Counter(
        subset for basket in baskets for subset in _nonempty_subsets(basket)
    )
    expected = [(list(items), count) for items, count in counts.items() if count >= 2]
    assert_rows(_mine_itemsets(spark, baskets, 0.25, fan_out=fan_out).counts, expected)


def test_itemsets_with_infrequent_pairs_are_pruned_before_shuffle(spark):
    baskets = [{1, 2, 3, *range(10 * i, 10 * i + 3)} for i in range(1, 101)]
    counts = _mine_itemsets(spark, baskets, 0.1).counts
    assert count_shuffled_rows(counts) < 2 * len(baskets)
    assert_rows(counts, [(list(items), 100) for items in _nonempty_subsets({1, 2, 3})])


def test_mining_raises_on_combinatorial_explosion(spark):
    with pytest.raises(ValueError, match="200 items"):
        _mine_itemsets(spark, [range(200), {1}], min_support=0.5)
    assert (
        _mine_itemsets(
            spark, [range(200), {1}], min_support=0.5, max_size=2
        ).counts.count()
        == 200 + 200 * 199 / 2
    )


def test_rule_metrics(spark):
    rules = generate_association_rules(
        _mine_itemsets(spark, [{1, 2}, {1, 2}, {1}, {3}], 0.0), 0.0
    )
    assert_rows(
        rules,
        [
            ([1], [2], 2, 0.5, 2 / 3, 4 / 3, 0.125, 1.5),
            ([2], [1], 2, 0.5, 1.0, 4 / 3, 0.125, None),
        ],
    )


@pytest.mark.parametrize("single_consequent", [False, True])
@pytest.mark.parametrize("room", [0, 500, 1500, 2500])
def test_rules_are_independent_of_broadcast_threshold(
    spark, monkeypatch, as_if_large, room, single_consequent
):
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", room)
    baskets = (
        [{1}] * 9
        + [{2, 3}] * 4
        + [{1, 2, 4}] * 3
        + [{2, 3, 5, 6}] * 2
        + [{1, 3, 5, 7, 8}, {4, 9}, {4}, set()]
    )
    counts = Counter(
        subset for basket in baskets for subset in _nonempty_subsets(basket)
    )
    expected = [
        (
            list(antecedent),
            consequent,
            count,
            count / counts[antecedent],
            count * len(baskets) / counts[antecedent] / counts[tuple(consequent)],
        )
        for items, count in counts.items()
        for antecedent in _nonempty_subsets(items)[:-1]
        for consequent in [sorted(set(items) - set(antecedent))]
        if 5 * count >= 2 * counts[antecedent]
        and (len(consequent) == 1 or not single_consequent)
    ]
    rules = generate_association_rules(
        _mine_itemsets(spark, baskets, 0.0), 0.4, single_consequent
    )
    assert_rows(
        rules.select("antecedent", "consequent", "baskets", "confidence", "lift"),
        expected,
    )


def test_most_candidate_rules_avoid_shuffle_when_itemsets_exceed_broadcast_threshold(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", 12_000)
    frequent_itemsets = _mine_itemsets(spark, combinations(range(10), 5), 0.0)
    assert not fits_broadcast(frequent_itemsets.counts)
    num_candidates = sum(
        2 ** len(items) - 2 for items, _ in rows(frequent_itemsets.counts)
    )
    assert (
        count_shuffled_rows(generate_association_rules(frequent_itemsets, 0.4))
        < num_candidates / 3
    )


def test_rows_above_cutoff_fit_broadcast_for_any_input_size(spark, monkeypatch):
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", 1000)
    for size, cutoff in [(0, 0), (10, 0), (40, 31), (5000, 5000)]:
        assert find_broadcast_cutoff(spark.range(1, size + 1), "id") == cutoff
        assert fits_broadcast(spark.range(cutoff + 1, size + 1))


def test_recommendations_are_aggregated_and_ranked_in_one_shuffle(frame, monkeypatch):
    shuffle_counts = []
    monkeypatch.setattr(
        itemsets,
        "materialize",
        lambda df: shuffle_counts.append(count_shuffled_rows(df)) or materialize(df),
    )
    baskets = frame("items array<int>", [([0, item],) for item in range(100, 200)])
    recommendations = apply_rules(
        baskets, frame(RULE_SCHEMA, [([0], [item], 0.5) for item in range(1, 21)])
    )
    assert recommendations.count() == 2000
    assert sum(shuffle_counts) < 3000


@pytest.mark.parametrize("room", [0, 10_000])
def test_apply_rules_keeps_duplicate_baskets_and_skips_empty_baskets(
    frame, monkeypatch, as_if_large, room
):
    monkeypatch.setattr("tablemill.operators.joins.BROADCAST_BYTES", room)
    baskets = frame(
        "who int, items array<int>",
        [(1, [1, 2]), (1, [1, 2]), (None, [1]), (2, []), (3, None)],
    )
    rules = frame(RULE_SCHEMA, [([1], [2], 0.5), ([1], [3], 0.5), ([1, 2], [3], 0.9)])
    recommendations = apply_rules(baskets, rules).select(
        "who", "item", "place", "confidence", "rule_count"
    )
    assert_rows(
        recommendations,
        [
            (1, 3, 1, 0.9, 2),
            (1, 3, 1, 0.9, 2),
            (None, 2, 1, 0.5, 1),
            (None, 3, 2, 0.5, 1),
        ],
    )


def test_label_rules_keeps_unlabelled_items(frame):
    rules = frame("antecedent array<int>, consequent array<int>", [([1, 2, 3], [4])])
    labelled_rules = label_rules(
        rules, frame("item int, label string", [(3, "a"), (1, "z"), (4, None)])
    )
    assert rows(labelled_rules) == [([1, 2, 3], [4], ["z", None, "a"], [None])]


def test_candidate_rules_for_large_itemset_span_multiple_partitions(frame):
    candidates = itemsets._generate_candidate_rules(
        frame("items array<int>", [(list(range(17)),), ([1, 2],)]),
        17,
        single_consequent=False,
    )
    mask_stats = candidates.groupBy(F.size("items")).agg(
        F.count("*"), F.count_distinct("_mask"), F.min("_mask"), F.max("_mask")
    )
    assert_rows(mask_stats, [(17, 2**17 - 2, 2**17 - 2, 1, 2**17 - 2), (2, 2, 2, 1, 2)])
    assert candidates.select(F.spark_partition_id()).distinct().count() >= 6


def test_item_support_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)
    lines = spark.range(100).selectExpr("id % 20 AS basket", "id % 40 AS item")
    instrumented_df = lines.mapInArrow(
        lambda batches: (rows_read.add(len(batch)) or batch for batch in batches),
        lines.schema,
    )
    assert_rows(
        itemsets.compute_item_support(instrumented_df, "basket", "item"),
        [(item, 1, 0.05) for item in range(40)],
    )
    assert rows_read.value == 100
