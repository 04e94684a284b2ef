"""Frequent itemsets and association rules.

MLlib's FP-growth has no itemset size limit, no basket weights and only single-consequent rules, and it mines
all itemsets with the same suffix item in one task. Here identical baskets are merged into weighted rows first, and
all counting uses partial aggregation, so neither a popular item nor a popular basket causes task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null, constant, total
from tablemill.functions.shares import min_count_for_ratio, ratio_at_least
from tablemill.operators.joins import (
    find_broadcast_cutoff,
    broadcast_if_small,
    fits_broadcast,
)
from tablemill.workspace import (
    get_target_parallelism,
    materialize,
    get_partition_count,
    ensure_min_partitions,
)

# Subsets of short baskets are enumerated in one pass, provided that yields at most FAN_OUT rows per purchased item
# and at most _MAX_PICKS rows per basket. Longer baskets use level-wise prefix extension instead.
FAN_OUT = 16
_MAX_PICKS = 2**14
# A result with more itemsets than this is too large to write, so fail fast instead of running indefinitely.
_HOPELESS_SETS = 2**44
# Candidate rules are expanded this many items at a time, with a repartition between steps.
_SPLIT_ITEMS = 12


@dataclass(frozen=True)
class Itemsets:
    """Frequent itemsets (``items``, sorted) with the number of ``baskets`` containing each, out of ``basket_count``.

    No itemset has more than ``max_size`` items, and every subset of an itemset is also included (downward closure).
    """

    counts: DataFrame
    basket_count: int
    max_size: int = 1

    def share(self, baskets: str) -> Column:
        return F.col(baskets) / max(self.basket_count, 1)

    def with_support(self) -> DataFrame:
        return self.counts.withColumn("support", self.share("baskets"))


def mine_frequent_itemsets(
    baskets: DataFrame,
    min_support: float,
    max_size: int | None = None,
    fan_out: float = FAN_OUT,
) -> Itemsets:
    """Find all itemsets of up to ``max_size`` items that meet ``min_support``, using an exact comparison.

    ``baskets`` must have an ``items`` column of sorted, deduplicated arrays. ``fan_out`` trades intermediate rows
    against the number of passes and does not affect the result.
    """
    weighted = materialize(baskets.groupBy("items").agg(F.count("*").alias("baskets")))
    lengths = weighted.groupBy(F.size("items").alias("length")).agg(
        F.count("*").alias("distinct"),
        F.sum("baskets").alias("baskets"),
        F.max("baskets").alias("most_copies"),
    )
    lengths = sorted(lengths.collect())
    basket_count = sum(row.baskets for row in lengths)
    min_count = max(1, min_count_for_ratio(min_support, basket_count))
    max_length = max([1, *(row.length for row in lengths)])
    max_size = min(max_size or max_length, max_length)
    for row in lengths:
        if (
            row.most_copies >= min_count
            and _subset_count(row.length, max_size) > _HOPELESS_SETS
        ):
            raise ValueError(
                f"all subsets of a basket of {row.length} items are frequent; raise the support"
            )

    cutoff = _max_enumerable_length(lengths, max_size, fan_out)
    enumerable, prefixes = weighted.filter(F.size("items") <= cutoff), _init_prefixes(
        weighted.filter(F.size("items") > cutoff)
    )

    def find_frequent(
        short_baskets: DataFrame, sizes: range, pairs: DataFrame | None = None
    ) -> DataFrame:
        nonlocal prefixes
        counts = _merge_counts(_enumerate_subsets(short_baskets, cutoff, sizes, pairs))
        if max_length > cutoff:
            counts, prefixes = _mine_long_baskets(
                prefixes, materialize(counts), min_count, sizes, max_size
            )
        return counts.filter(F.col("baskets") >= min_count)

    all_sizes = range(1, max_size + 1)
    if min_count == 1 or min(cutoff, max_size) <= 2:
        return Itemsets(
            find_frequent(ensure_min_partitions(enumerable), all_sizes),
            basket_count,
            max_size,
        )
    # Items and pairs are cheap to count, and infrequent pairs prune most larger itemsets before the shuffle.
    small_itemsets = materialize(find_frequent(enumerable, all_sizes[:2]))
    large_itemsets = find_frequent(
        ensure_min_partitions(enumerable),
        all_sizes[2:],
        pairs=small_itemsets.filter(F.size("items") == 2),
    )
    return Itemsets(small_itemsets.union(large_itemsets), basket_count, max_size)


def compute_item_support(
    lines: DataFrame, basket_col: str, item_col: str, min_support: float = 0.0
) -> DataFrame:
    """Return the basket count (``baskets``) and ``support`` of each item that meets ``min_support``."""
    baskets = (
        lines.filter(all_not_null([basket_col, item_col]))
        .groupBy(basket_col)
        .agg(F.collect_set(item_col).alias("_items"))
    )
    by_item = baskets.select(F.posexplode("_items").alias("_at", item_col)).groupBy(
        item_col
    )
    # Each basket has exactly one item at position 0, so the same pass also counts the baskets.
    counts = materialize(
        by_item.agg(
            F.count("*").alias("baskets"),
            F.count_if(F.col("_at") == 0).alias("_firsts"),
        )
    )
    basket_count = counts.agg(total("_firsts")).first()[0]
    frequent = counts.filter(
        F.col("baskets") >= min_count_for_ratio(min_support, basket_count)
    ).drop("_firsts")
    return Itemsets(frequent, basket_count).with_support()


def _subset_count(num_items: int, max_size: int) -> int:
    return (
        2**num_items - 1
        if num_items <= max_size
        else sum(math.comb(num_items, size + 1) for size in range(max_size))
    )


def _max_enumerable_length(lengths: list[Row], max_size: int, fan_out: float) -> int:
    """Return the maximum basket length for which enumerating all subsets stays within the row limits."""
    max_length = 1
    row_budget = fan_out * sum(row.length * row.baskets for row in lengths)
    for row in lengths:
        num_subsets = _subset_count(row.length, max_size)
        if num_subsets > _MAX_PICKS or num_subsets * row.distinct > row_budget:
            break
        max_length = max(max_length, row.length)
        row_budget = row_budget - num_subsets * row.distinct
    return max_length


def _merge_counts(*parts: DataFrame) -> DataFrame:
    combined = reduce(
        DataFrame.union, (part.select("items", "baskets") for part in parts)
    )
    return combined.groupBy("items").agg(F.sum("baskets").alias("baskets"))


def _enumerate_subsets(
    baskets: DataFrame, max_length: int, sizes: range, pairs: DataFrame | None
) -> DataFrame:
    """Enumerate each basket's subsets of the given sizes using precomputed index combinations.

    If the frequent ``pairs`` are provided, subsets containing an infrequent pair may be pruned.
    """
    max_size = min(sizes[-1], max_length)
    # Sort by last index so that the combinations for a shorter basket are a prefix of the list.
    index_combos = sorted(
        (combo for size in sizes for combo in combinations(range(max_length), size)),
        key=max,
    )
    combo_counts = constant(
        [
            sum(math.comb(length, size) for size in sizes)
            for length in range(max_length + 1)
        ],
        "array<int>",
    )
    combo_number = F.explode(F.sequence(F.lit(1), F.get(combo_counts, F.size("items"))))
    candidates = baskets.filter(F.size("items") >= sizes[0]).select(
        "items", "baskets", combo_number.alias("_number")
    )
    candidates = candidates.withColumn(
        "_pick",
        F.element_at(constant(index_combos, "array<array<int>>"), F.col("_number")),
    )
    if pairs is not None and fits_broadcast(pairs):
        candidates = _prune_infrequent_pairs(candidates, pairs)
    padded = F.array(*(F.get("items", F.get("_pick", i)) for i in range(max_size)))
    return candidates.select(
        F.slice(padded, 1, F.size("_pick")).alias("items"), "baskets"
    )


def _prune_infrequent_pairs(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep candidates whose first two, last two, and first and last items are all frequent ``pairs``.

    Pairs are compared by hash. A collision only causes a false positive, which is filtered out after counting.
    """
    frequent_hashes = F.broadcast(
        pairs.select(F.xxhash64(F.get("items", 0), F.get("items", 1)).alias("_pair"))
    )
    for positions in ((1, 2), (-2, -1), (1, -1)):
        pair_hash = F.xxhash64(
            *(F.get("items", F.element_at("_pick", position)) for position in positions)
        )
        candidates = candidates.join(
            frequent_hashes, pair_hash == F.col("_pair"), "left_semi"
        )
    return candidates


def _init_prefixes(baskets: DataFrame) -> DataFrame:
    return baskets.select(
        F.slice("items", 1, 0).alias("_start"), F.col("items").alias("_rest"), "baskets"
    )


def _mine_long_baskets(
    prefixes: DataFrame,
    short_counts: DataFrame,
    min_count: int,
    sizes: range,
    max_size: int,
) -> tuple[DataFrame, DataFrame]:
    """Add long-basket itemsets of the given sizes to ``short_counts``, extending only globally frequent prefixes.

    Every prefix of a frequent itemset is frequent, so frequent itemsets get exact counts. Others may be
    undercounted, but are infrequent either way.

    Each row of ``prefixes`` holds a frequent prefix and the remaining basket items that may extend it.
    Returns the counts and the prefixes for the next level.
    """
    level_counts = []
    for size in sizes:
        prefixes = materialize(
            prefixes.withColumn("_row", F.monotonically_increasing_id())
        )
        if prefixes.isEmpty():
            break
        extended = ensure_min_partitions(prefixes).select(
            "_row", "_start", "baskets", F.explode("_rest").alias("_item")
        )
        extended = extended.withColumn(
            "items", F.array_append("_start", F.col("_item"))
        )
        level_counts.append(materialize(_merge_counts(extended)))
        if size == max_size:
            break
        global_counts = _merge_counts(
            level_counts[-1], short_counts.filter(F.size("items") == size)
        )
        frequent = materialize(
            global_counts.filter(F.col("baskets") >= min_count).select("items")
        )
        prefixes = _extend_prefixes(
            extended.join(broadcast_if_small(frequent), "items", "left_semi")
        )
    return _merge_counts(short_counts, *level_counts), prefixes


def _extend_prefixes(frequent_extensions: DataFrame) -> DataFrame:
    """Turn each frequent extension into a new prefix, keeping only later items that also gave a frequent extension."""
    prefixes = (
        frequent_extensions.groupBy("_row", "_start", "baskets")
        .agg(F.sort_array(F.collect_list("_item")).alias("_rest"))
        .select("*", F.posexplode("_rest").alias("_at", "_item"))
        .select(
            F.array_append("_start", F.col("_item")).alias("_start"),
            F.slice("_rest", F.col("_at") + 2, F.size("_rest")).alias("_rest"),
            "baskets",
        )
    )
    return (
        prefixes.filter(F.size("_rest") > 0)
        .groupBy("_start", "_rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _generate_candidate_rules(
    counts: DataFrame, max_size: int, single_consequent: bool
) -> DataFrame:
    """Return one row per candidate rule of each itemset, with the bitmask ``_mask`` marking the antecedent items."""

    def power_of_two(exponent: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), exponent)

    candidates = ensure_min_partitions(counts).filter(F.size("items") > 1)
    size = F.size("items")
    if single_consequent:
        candidates = candidates.withColumn(
            "_at", F.explode(F.sequence(F.lit(0), size - 1))
        )
        return candidates.withColumn(
            "_mask", power_of_two(size) - 1 - power_of_two(F.col("_at"))
        )
    if max_size > _SPLIT_ITEMS:
        max_size = counts.agg(F.max(size)).first()[0] or 1
    candidates = candidates.withColumn("_mask", F.lit(0).cast("bigint"))
    for offset in reversed(range(0, max_size, _SPLIT_ITEMS)):
        num_bits = F.least(F.greatest(size - offset, F.lit(0)), F.lit(_SPLIT_ITEMS))
        bits = F.explode(F.sequence(F.lit(0), power_of_two(num_bits) - 1))
        candidates = candidates.withColumn("_bits", bits).withColumn(
            "_mask", F.col("_mask") + F.col("_bits") * 2**offset
        )
        if offset:
            candidates = candidates.repartition(
                get_target_parallelism(candidates.sparkSession), "items", "_mask"
            )
    return candidates.filter(F.col("_mask").between(1, power_of_two(size) - 2))


def _generate_confident_rules(
    itemsets: Itemsets, min_confidence: float, single_consequent: bool
) -> DataFrame:
    """Return rules that meet ``min_confidence``, with ``_antecedent_baskets`` and ``_consequent_baskets`` counts.

    Candidate rules far outnumber itemsets and mostly look up the counts of the most frequent ones. As many of those
    counts as fit are broadcast, and a candidate is only shuffled if the broadcast lookup cannot resolve it.
    """
    counts = materialize(itemsets.counts)
    cutoff = find_broadcast_cutoff(counts, "baskets")
    top_counts = broadcast_if_small(counts.filter(F.col("baskets") > cutoff))

    def select_items(mask_bit: int) -> Column:
        return F.filter("items", lambda _, i: F.bit_get("_mask", i) == mask_bit)

    def build_candidates(condition: Column) -> DataFrame:
        return _generate_candidate_rules(
            counts.filter(condition), itemsets.max_size, single_consequent
        ).withColumn("antecedent", select_items(1))

    def filter_by_confidence(candidates: DataFrame, lookup: DataFrame) -> DataFrame:
        return (
            candidates.join(
                lookup.toDF("antecedent", "_antecedent_baskets"), "antecedent", "left"
            )
            .fillna({"_antecedent_baskets": cutoff})
            .filter(ratio_at_least("baskets", "_antecedent_baskets", min_confidence))
            .withColumn("consequent", select_items(0))
            .join(
                lookup.toDF("consequent", "_consequent_baskets"), "consequent", "left"
            )
            .fillna({"_consequent_baskets": cutoff})
        )

    # Subsets are at least as frequent as their itemset, so here any count missing from top_counts equals the cutoff.
    rules = filter_by_confidence(
        build_candidates(F.col("baskets") >= cutoff), top_counts
    )
    if cutoff <= 1:
        return rules
    is_low_confidence = (F.col("antecedent") == F.col("_common")) & ~ratio_at_least(
        "baskets", "_common_baskets", min_confidence
    )
    unresolved = build_candidates(F.col("baskets") < cutoff).join(
        top_counts.toDF("_common", "_common_baskets"), is_low_confidence, "anti"
    )
    return rules.unionByName(filter_by_confidence(unresolved, counts.hint("merge")))


def generate_association_rules(
    itemsets: Itemsets, min_confidence: float, single_consequent: bool = False
) -> DataFrame:
    """Generate all association rules that meet ``min_confidence`` from the frequent itemsets.

    Returns ``antecedent`` and ``consequent`` as sorted arrays with ``baskets``, ``support``, ``confidence``,
    ``lift``, ``leverage`` and ``conviction``, which is null when confidence is 1.
    """
    rules = _generate_confident_rules(itemsets, min_confidence, single_consequent)
    support = itemsets.share("baskets")
    consequent_support = itemsets.share("_consequent_baskets")
    confidence = F.col("baskets") / F.col("_antecedent_baskets")
    return rules.select(
        "antecedent",
        "consequent",
        "baskets",
        support.alias("support"),
        confidence.alias("confidence"),
        (confidence / consequent_support).alias("lift"),
        (support - itemsets.share("_antecedent_baskets") * consequent_support).alias(
            "leverage"
        ),
        F.try_divide(1 - consequent_support, 1 - confidence).alias("conviction"),
    )


def apply_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply single-consequent rules, returning one row per basket and recommended ``item`` not already in it.

    Adds the number of matching rules (``rule_count``), their highest ``confidence`` and the rank by it (``place``).
    Baskets are deduplicated before matching, and each rule uses its least frequent antecedent item as the join key.
    """
    distinct_baskets = materialize(baskets.select("items").distinct())
    join_key = F.explode("items").alias("_key")
    item_counts = (
        distinct_baskets.select(join_key)
        .groupBy("_key")
        .agg(F.count("*").alias("_holders"))
    )
    item_rules = rules.select(
        "antecedent", F.get("consequent", 0).alias("item"), "confidence"
    )
    keyed_rules = (
        item_rules.select("*", F.explode("antecedent").alias("_key"))
        .join(item_counts, "_key")
        .groupBy(*item_rules.columns)
    )
    keyed_rules = materialize(
        keyed_rules.agg(F.min_by("_key", "_holders").alias("_key"))
    )

    # Partition baskets by items so that matches with broadcast rules are aggregated without another shuffle.
    num_partitions = max(
        get_target_parallelism(baskets.sparkSession),
        get_partition_count(distinct_baskets),
    )
    basket_items = distinct_baskets.repartition(num_partitions, "items").select(
        "items", join_key
    )
    rule_applies = ~F.array_contains("items", F.col("item")) & (
        F.size(F.array_except("antecedent", "items")) == 0
    )
    recommendations = (
        basket_items.join(broadcast_if_small(keyed_rules), "_key")
        .filter(rule_applies)
        .groupBy("items", "item")
    )
    recommendations = recommendations.agg(
        F.max("confidence").alias("confidence"), F.count("*").alias("rule_count")
    )
    rank = F.row_number().over(
        Window.partitionBy("items").orderBy(F.desc("confidence"), "item")
    )
    # Rebalance to size partitions by the recommendations and keep the sort and aggregation from sharing task memory.
    ranked = recommendations.hint("rebalance", "items").withColumn("place", rank)
    return baskets.join(materialize(ranked), "items")


def label_rules(rules: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``antecedent_labels`` and ``consequent_labels`` from an (item, label) lookup table with one row per item.

    Each array has one label per item, in item order. Missing labels become null, and the rule is retained.
    """
    rule_items = rules.select(
        "*", F.posexplode(F.concat("antecedent", "consequent")).alias("_at", "_item")
    )
    ordered_labels = F.sort_array(F.collect_list(F.struct("_at", "_label")))["_label"]
    labelled = rule_items.join(labels.toDF("_item", "_label"), "_item", "left").groupBy(
        *rules.columns
    )
    return labelled.agg(ordered_labels.alias("_labels")).select(
        *rules.columns,
        F.slice("_labels", 1, F.size("antecedent")).alias("antecedent_labels"),
        F.slice("_labels", F.size("antecedent") + 1, F.size("consequent")).alias(
            "consequent_labels"
        ),
    )
