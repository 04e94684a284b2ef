"""Approximate k-nearest neighbors for every row, for tables too large for an all-pairs comparison.

Implements NN-Descent (Dong, Charikar and Li, 2011). The graph is initialized by sorting the vectors several times by
random-hyperplane LSH signatures and comparing nearby rows. Each iteration then compares every vector's neighbors
with each other. Iteration stops once a sample of queries, checked against an exact search, reaches the target
recall; if progress stalls, the neighbor lists are enlarged.

Each iteration shuffles every vector to all of its neighbors, which is expensive. Large tables are therefore
initialized from an inverted file (IVF) index (``cells``), which usually reaches the target recall without iterating.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import total
from tablemill.functions.hashing import SEED
from tablemill.ml.blocks import repartition_and_group, map_vectors
from tablemill.operators.joins import broadcast_if_small
from tablemill.operators.ordering import add_row_number, top_k_per_group
from tablemill.vectors.cells import EDGE_SCHEMA, find_neighbors_in_cells
from tablemill.vectors.search import (
    find_top_k_matches,
    to_normalized_matrix,
    select_searchable_vectors,
    find_nearest_neighbors,
    normalize_rows,
)
from tablemill.workspace import limit_partitions, materialize

log = logging.getLogger(__name__)

# Minimum number of vectors at which the graph is initialized from an IVF index.
MIN_FILED_ROWS = 50_000
# Each sort pass compares vectors within runs of this many consecutive rows.
ROWS_PER_RUN = 256
_NUM_SORT_PASSES = 4
_RECALL_SAMPLE_QUERIES = 200
# An iteration has stalled if it closes less than this fraction of the remaining gap to full recall.
_MIN_IMPROVEMENT = 0.15
_MEMBERS_PER_BATCH = 50_000
_DIGEST_COLUMNS = ["digest", "second_digest"]


@dataclass(frozen=True)
class NeighborGraph:
    """A k-NN graph: ``edges`` from each vector to its neighbors, ranked by ``place``, and the measured ``recall``.

    ``comparisons`` is the number of similarity computations per vector.
    """

    edges: DataFrame
    recall: float
    comparisons: int


def find_approximate_neighbors(
    df: DataFrame,
    key: str,
    vector: str,
    k: int = 10,
    recall: float = 0.93,
    seed: int = SEED,
) -> DataFrame:
    """Return up to ``k`` neighbors per row (``query_id``), ranked by ``place``, with their cosine ``similarity``.

    Similarities are rounded to 9 decimals. ``recall`` is the approximate fraction of exact neighbors returned. Rows
    with identical vectors always match each other.
    """
    # Two hashes identify a vector as reliably as its values do, and are much cheaper as sort and join keys.
    vectors = select_searchable_vectors(df, key, vector).withColumns(
        dict(zip(_DIGEST_COLUMNS, [F.xxhash64("vector"), F.hash("vector")]))
    )
    # At most k + 1 duplicates of a vector can appear as neighbors, so exclude the rest from the search.
    candidates = materialize(
        top_k_per_group(vectors, _DIGEST_COLUMNS, ["id"], k + 1, "copy")
    )
    duplicate_groups = candidates.groupBy(_DIGEST_COLUMNS).agg(
        F.sort_array(F.collect_list("id")).alias("firsts")
    )
    duplicate_groups = materialize(duplicate_groups.filter(F.size("firsts") > 1))
    duplicate_edges = duplicate_groups.select(
        F.explode("firsts").alias("query_id"), "firsts"
    )
    duplicate_edges = duplicate_edges.select(
        "query_id", F.explode(F.array_remove("firsts", F.col("query_id"))), F.lit(1.0)
    )
    graph = build_neighbor_graph(
        candidates.select("id", "vector"), k, recall, duplicate_edges, seed
    )

    capped_groups = broadcast_if_small(duplicate_groups.filter(F.size("firsts") > k))
    overflow = vectors.join(capped_groups, _DIGEST_COLUMNS).filter(
        F.col("id") > F.array_max("firsts")
    )
    overflow = overflow.select("id", F.posexplode(F.slice("firsts", 1, k))).select(
        "id", F.col("pos") + 1, "col", F.lit(1.0)
    )
    return (
        graph.edges.filter(F.col("place") <= k)
        .select("query_id", "place", "neighbor_id", "similarity")
        .union(overflow)
    )


def build_neighbor_graph(
    vectors: DataFrame,
    k: int,
    recall: float,
    known_edges: DataFrame | None = None,
    seed: int = SEED,
) -> NeighborGraph:
    """Build a k-NN graph over materialized ``id`` and ``vector`` rows, iterating until ``recall`` is reached.

    Any ``known_edges`` are added to the initial candidates.
    """
    num_vectors = vectors.count()
    rng = np.random.default_rng(seed)
    max_degree = k + max(k, 10)
    sample_queries = (
        limit_partitions(vectors)
        .orderBy(F.xxhash64(F.lit(seed), "id"))
        .limit(_RECALL_SAMPLE_QUERIES)
    )
    ground_truth = find_nearest_neighbors(
        vectors, sample_queries, "id", "vector", k
    ).groupBy("query_id")
    thresholds = F.broadcast(
        materialize(ground_truth.agg((F.min("similarity") - 2e-9).alias("bar")))
    )
    expected_hits = min(num_vectors, _RECALL_SAMPLE_QUERIES) * min(k, num_vectors - 1)

    if num_vectors >= MIN_FILED_ROWS:
        # Target a higher recall so that sampling noise in the recall estimate does not trigger an iteration.
        candidates, comparisons = find_neighbors_in_cells(
            vectors, num_vectors, k, (1 + recall) / 2, seed
        )
    else:
        candidates = _build_edges_from_sorted_runs(
            vectors, num_vectors, max_degree, rng
        )
        comparisons = _NUM_SORT_PASSES * ROWS_PER_RUN
    candidates = (
        candidates.union(known_edges) if known_edges else candidates
    ).withColumn("is_new", F.lit(True))
    current_recall = 0.0
    while True:
        deduplicated = candidates.groupBy("query_id", "neighbor_id")
        deduplicated = deduplicated.agg(
            F.max("similarity").alias("similarity"),
            F.bool_and("is_new").alias("is_new"),
        )
        edges = materialize(
            top_k_per_group(
                deduplicated,
                ["query_id"],
                [F.desc("similarity"), "neighbor_id"],
                max_degree,
            )
        )
        hits = edges.join(thresholds, "query_id").filter(
            (F.col("place") <= k) & (F.col("similarity") >= F.col("bar"))
        )
        previous_recall = current_recall
        current_recall = hits.count() / expected_hits if expected_hits > 0 else 1.0
        log.info(
            "recall %.3f with %d neighbours and %d comparisons per vector",
            current_recall,
            max_degree,
            comparisons,
        )
        if current_recall >= recall or max_degree > 2 * num_vectors:
            return NeighborGraph(edges, current_recall, comparisons)
        has_stalled = (
            not current_recall
            or previous_recall
            and current_recall - previous_recall
            < _MIN_IMPROVEMENT * (1 - previous_recall)
        )
        if has_stalled:
            # Larger neighbor lists can accept previously rejected pairs, so mark all edges for comparison again.
            max_degree = max_degree + max_degree // 2
            edges = edges.withColumn("is_new", F.lit(True))
        neighborhoods = _build_neighborhoods(edges, max_degree)
        pair_counts = neighborhoods.groupBy("centre").agg(
            (F.count("*") * F.count_if("is_new")).alias("pairs")
        )
        comparisons += pair_counts.agg(total("pairs")).first()[0] // num_vectors
        new_edges = _among_neighbours(
            vectors, edges, neighborhoods, num_vectors, max_degree
        )
        candidates = (
            edges.drop("place")
            .withColumn("is_new", F.lit(False))
            .union(new_edges.withColumn("is_new", F.lit(True)))
        )
        if has_stalled:
            lsh_edges = _build_edges_from_sorted_runs(
                vectors, num_vectors, max_degree, rng
            ).withColumn("is_new", F.lit(True))
            candidates = candidates.union(lsh_edges)
            comparisons = comparisons + _NUM_SORT_PASSES * ROWS_PER_RUN


def _build_edges_from_sorted_runs(
    vectors: DataFrame, num_vectors: int, max_degree: int, rng: np.random.Generator
) -> DataFrame:
    seed = rng.integers(2**32)

    def compute_signatures(block: np.ndarray) -> np.ndarray:
        hyperplanes = np.random.default_rng(seed).normal(
            size=(block.shape[1], _NUM_SORT_PASSES * 64)
        )
        return (
            np.packbits(normalize_rows(block) @ hyperplanes > 0, axis=1)
            .view(">i8")
            .astype(np.int64)
        )

    def match_within_run(run: pa.Table) -> pa.Table:
        return (
            find_top_k_matches(run, run, max_degree)
            .drop_columns("similarity")
            .rename_columns({"closeness": "similarity"})
        )

    signatures = vectors.select(
        "id",
        F.posexplode(map_vectors("vector", compute_signatures, "array<bigint>")).alias(
            "sorting", "code"
        ),
    )
    ranked = add_row_number(
        materialize(signatures), ["sorting", "code", "id"], "rank", start=0
    )
    runs = ranked.select(
        "id",
        "sorting",
        F.floor(F.col("rank") % num_vectors / ROWS_PER_RUN).alias("run"),
    ).join(vectors, "id")
    return repartition_and_group(runs, "sorting", "run").applyInArrow(
        match_within_run, EDGE_SCHEMA
    )


def _build_neighborhoods(edges: DataFrame, max_degree: int) -> DataFrame:
    """For each ``centre``, return the ``id`` of its neighbors and of up to ``max_degree`` reverse neighbors."""
    incoming_edges = top_k_per_group(
        edges, ["neighbor_id"], [F.desc("similarity"), "query_id"], max_degree
    )
    combined_edges = edges.select("query_id", "neighbor_id", "is_new").union(
        incoming_edges.select("neighbor_id", "query_id", "is_new")
    )
    neighborhoods = combined_edges.toDF("centre", "id", "is_new").groupBy(
        "centre", "id"
    )
    return materialize(neighborhoods.agg(F.bool_and("is_new").alias("is_new")))


def _among_neighbours(
    vectors: DataFrame,
    edges: DataFrame,
    neighborhoods: DataFrame,
    num_vectors: int,
    max_degree: int,
) -> DataFrame:
    """Run the NN-Descent local join: compare each neighborhood's new members with all of its members.

    If a vector's neighbor list is full, a candidate must exceed the similarity of its last neighbor (``bar``).
    """
    thresholds = edges.filter(F.col("place") == max_degree).selectExpr(
        "query_id AS id", "similarity AS bar"
    )
    vectors_with_thresholds = vectors.join(thresholds, "id", "left").fillna(-2.0, "bar")
    batch_id = F.pmod(
        F.xxhash64("centre"),
        F.lit(max(math.ceil(2 * max_degree * num_vectors / _MEMBERS_PER_BATCH), 32)),
    )
    neighborhoods = neighborhoods.join(
        vectors_with_thresholds.hint("merge"), "id"
    ).withColumn("batch", batch_id)

    def compare_members(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [("centre", "ascending"), ("is_new", "descending"), ("id", "ascending")]
        )
        ids, id_codes = np.unique(table["id"].to_numpy(), return_inverse=True)
        src, dst, similarity = map(
            np.concatenate, zip(*_generate_candidate_edges(table))
        )
        _, unique_idx = np.unique(
            id_codes[src] * len(ids) + id_codes[dst], return_index=True
        )
        columns = [
            ids[id_codes[src[unique_idx]]],
            ids[id_codes[dst[unique_idx]]],
            similarity[unique_idx],
        ]
        return pa.table(columns, ["query_id", "neighbor_id", "similarity"])

    return repartition_and_group(neighborhoods, "batch").applyInArrow(
        compare_members, EDGE_SCHEMA
    )


def _generate_candidate_edges(
    table: pa.Table,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    unit_vectors = to_normalized_matrix(table)
    thresholds = table["bar"].to_numpy()
    starts = np.unique(table["centre"].to_numpy(), return_index=True)[1]
    old_starts = starts + np.add.reduceat(table["is_new"].to_numpy(), starts, dtype=int)
    for start, old_start, end in zip(starts, old_starts, [*starts[1:], len(table)]):
        similarity = (unit_vectors[start:old_start] @ unit_vectors[start:end].T).round(
            9
        )
        np.fill_diagonal(similarity, -np.inf)
        src, dst = np.nonzero(similarity > thresholds[start:old_start, None])
        yield start + src, start + dst, similarity[src, dst]
        dst, src = np.nonzero(
            similarity[:, old_start - start :] > thresholds[old_start:end]
        )
        yield old_start + src, start + dst, similarity[dst, old_start - start + src]
