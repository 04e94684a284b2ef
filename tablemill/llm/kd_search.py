"""Exact top-k search over integer vectors, with a KD-tree per shard.

Each block of queries first searches one shard. A query's k-th best result there becomes its pruning threshold on
all other shards, which visit only the bounding boxes that could contain a better result.
"""

from __future__ import annotations

import heapq
import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column
from tablemill.workspace import materialize

SHARD_ROWS = 32_768
BLOCK_ROWS = 4_096
LEAF_ROWS = 128
METRICS = ("inner_product", "euclidean")

_WORST_SCORE = np.iinfo(np.int64).min
_PACKED_SCHEMA = "part int, arrays binary"
_RESULT_SCHEMA = "block int, slot long, query_id long, vec_id long, score long"


def quantize(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or would overflow a long."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(to_column(vector), quantize_component)


class KDTree(NamedTuple):
    """An array-backed complete binary tree. Node n has children 2n + 1 and 2n + 2 and covers a slice of ``points``."""

    ids: np.ndarray
    points: np.ndarray
    stretches: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_id: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, points: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> KDTree:
        """Build a tree with tight bounding boxes, splitting each node at the median of its widest dimension."""
        num_internal = (
            2
            ** min(
                ((len(ids) - 1) // leaf_rows).bit_length(), len(ids).bit_length() - 1
            )
            - 1
        )
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        boxes = []
        for node, (start, end) in enumerate(spans):
            row_idx = order[start:end]
            node_points = points[row_idx]
            low = node_points.min(axis=0)
            high = node_points.max(axis=0)
            boxes.append((low, high, ids[row_idx].min()))
            if node < num_internal:
                order[start:end] = row_idx[
                    np.argsort(node_points[:, np.argmax(high - low)], kind="stable")
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], points[order], np.array(spans), *map(np.array, zip(*boxes))
        )


class _TopKResults(NamedTuple):
    """The running top-k results per query, best first. Entries not marked ``found`` are only pruning thresholds."""

    scores: np.ndarray
    ids: np.ndarray
    found: np.ndarray

    @classmethod
    def to_beat(cls, scores: np.ndarray, ids: np.ndarray, k: int) -> _TopKResults:
        return cls(
            *(
                np.repeat(column[:, None], k, axis=1)
                for column in (scores, ids, np.zeros(len(ids), bool))
            )
        )

    def admits(
        self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Return a mask of queries whose row of ``scores`` has a candidate at least as good as their k-th result."""
        kth_score = self.scores[query_idx, -1:]
        kth_id = self.ids[query_idx, -1:]
        return ((scores > kth_score) | (scores == kth_score) & (ids <= kth_id)).any(
            axis=1
        )

    def add(self, query_idx: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        needs_update = self.admits(query_idx, scores, ids)
        query_idx, scores = query_idx[needs_update], scores[needs_update]
        candidates = (
            scores,
            np.broadcast_to(ids, scores.shape),
            scores != _WORST_SCORE,
        )
        scores, ids, found = (
            np.hstack([current[query_idx], new])
            for current, new in zip(self, candidates)
        )
        top_idx = np.lexsort([~found, ids, ~scores])[:, : self.scores.shape[1]]
        for current, merged in zip(self, (scores, ids, found)):
            current[query_idx] = np.take_along_axis(merged, top_idx, axis=1)


class TreeSearch:
    """Batched search of one tree. Queries traverse it together, so scanning a leaf takes one matrix multiplication."""

    def __init__(
        self, tree: KDTree, query_ids: np.ndarray, queries: np.ndarray, metric: str
    ):
        num_dims = max(queries.shape[1], tree.points.shape[1])
        max_abs_score = (
            4.0
            * num_dims
            * float(max(np.abs(queries).max(), np.abs(tree.points).max())) ** 2
        )
        # float64 multiplies much faster and is exact up to 2 ** 53. Beyond that, widen the bounds for rounding error.
        self._type, self._slack = (
            (np.float64, 0.0)
            if max_abs_score < 2**53
            else (np.int64, max_abs_score * 1e-12)
        )
        self._queries, self._points, self._low, self._high = (
            np.pad(matrix, [(0, 0), (0, num_dims - matrix.shape[1])]).astype(np.float64)
            for matrix in (queries, tree.points, tree.low, tree.high)
        )
        self._tree = tree
        self._query_ids = query_ids
        self._euclidean = metric == "euclidean"
        self._first_leaf = len(tree.stretches) // 2
        self.comparisons = 0

    def _bounds(self, active: np.ndarray, node: int) -> np.ndarray:
        """Return each active query's upper bound on the score of any point in the node's bounding box."""
        queries = self._queries[active]
        low = self._low[node]
        high = self._high[node]
        if self._euclidean:
            return self._slack - np.square(queries - queries.clip(low, high)).sum(
                axis=1
            )
        return self._slack + queries @ low + np.maximum(queries, 0) @ (high - low)

    def _scan(self, active: np.ndarray, leaf: int, results: _TopKResults) -> None:
        span = slice(*self._tree.stretches[leaf])
        queries = self._queries[active].astype(self._type)
        points = self._points[span].astype(self._type)
        scores = queries @ points.T
        if self._euclidean:
            scores = (
                2 * scores
                - np.square(points).sum(axis=1)
                - np.square(queries).sum(axis=1)[:, None]
            )
        ids = self._tree.ids[span]
        results.add(
            active,
            np.where(
                ids == self._query_ids[active, None],
                _WORST_SCORE,
                scores.astype(np.int64),
            ),
            ids,
        )
        self.comparisons += scores.size

    def _descend(self, active: np.ndarray, node: int, results: _TopKResults) -> None:
        """Descend greedily to each query's most promising leaf and scan it."""
        if node >= self._first_leaf:
            self._scan(active, node, results)
        elif len(active):
            go_left = self._bounds(active, 2 * node + 1) >= self._bounds(
                active, 2 * node + 2
            )
            self._descend(active[go_left], 2 * node + 1, results)
            self._descend(active[~go_left], 2 * node + 2, results)

    def run(
        self, k: int, thresholds: tuple[np.ndarray, np.ndarray] | None = None
    ) -> _TopKResults:
        """Return each query's top-k points that are at least as good as its score and id in ``thresholds``."""
        all_idx = np.arange(len(self._queries))
        initial_results = _TopKResults.to_beat(
            *(thresholds or [np.full(len(all_idx), _WORST_SCORE)] * 2), k
        )
        self._descend(all_idx, 0, initial_results)
        results = _TopKResults.to_beat(
            initial_results.scores[:, -1], initial_results.ids[:, -1], k
        )
        heap = [(0.0, 0, all_idx, self._bounds(all_idx, 0))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[
                results.admits(active, bounds[:, None], self._tree.first_id[node])
            ]
            if node >= self._first_leaf:
                self._scan(active, node, results)
            elif len(active):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(active, child)
                    heapq.heappush(heap, (-bounds.max(), child, active, bounds))
        return results


def _pack(partition_id: pa.Scalar, *arrays: np.ndarray) -> pa.Table:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        *(
            array.astype(np.min_scalar_type(min(array.min(), ~array.max(), -1)))
            for array in arrays
        ),
    )
    return pa.table({"part": pa.array([partition_id]), "arrays": [buffer.getvalue()]})


def _unpack(packed: pa.Table) -> list[np.ndarray]:
    return [
        array.astype(np.int64)
        for array in np.load(io.BytesIO(packed["arrays"][0].as_py())).values()
    ]


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted ids and their vectors, zero-padded to the same length."""
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), max(lengths.max(), 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["id"].to_numpy(), matrix


def _partition_vectors(
    df: DataFrame, id_col: str, vector_col: str, metric: str, target_rows: int
) -> tuple[DataFrame, int]:
    """Hash valid vectors into partitions (``part``) of about ``target_rows``. Return them with the partition count."""
    if df.schema[vector_col].dataType.elementType.typeName() not in (
        "byte",
        "short",
        "integer",
        "long",
    ):
        raise TypeError(f"{vector_col} must hold whole numbers; see quantize")
    selected_df = df.select(
        to_column(id_col).cast("long"), to_column(vector_col).cast("array<long>")
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    is_overflow_safe = squared_norm < (
        2.0**61 if metric == "euclidean" else 2.0**63
    ) * (1 - 1e-9)
    valid_df = materialize(
        selected_df.toDF("id", "vector").filter(
            F.col("id").isNotNull() & is_overflow_safe
        )
    )
    num_parts = max(1, math.ceil(valid_df.count() / target_rows))
    return (
        valid_df.withColumn(
            "part", F.pmod(F.xxhash64("id", "vector"), F.lit(num_parts)).cast("int")
        ),
        num_parts,
    )


def top_k(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    metric: str = "inner_product",
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to k best matches per query, with columns ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product, or the negative squared distance for "euclidean". Ties are broken by the smaller
    id, and vectors with the query's own id are excluded. Shorter vectors are zero-padded.

    Rows are dropped if the id, the vector or any component is null, or if the norm is large enough that a score could
    overflow. Inputs are not deduplicated: duplicate vectors can occupy several ranks, and duplicate queries each get
    their own results. Other columns are ignored. The result is empty if either input is empty.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    vectors_df, num_shards = _partition_vectors(
        vectors_df, id_col, vector_col, metric, shard_rows
    )
    queries_df, num_blocks = _partition_vectors(
        queries_df, id_col, vector_col, metric, block_rows
    )

    def build_index(key: tuple, table: pa.Table) -> pa.Table:
        return _pack(key[0], *KDTree.build(*_to_padded_matrix(table)))

    def search_seed_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block):
            return pa.table({})
        query_ids, queries = _to_padded_matrix(block)
        results = _TopKResults.to_beat(*[np.full(len(block), _WORST_SCORE)] * 2, k)
        if len(shard):
            results = TreeSearch(
                KDTree(*_unpack(shard)), query_ids, queries, metric
            ).run(k)
        return _pack(
            key[0],
            query_ids,
            queries,
            results.scores,
            results.ids,
            results.found.astype(np.int64),
        )

    def search_other_shard(key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return pa.table({})
        query_ids, queries, scores, ids, found = _unpack(block)
        if key[0].as_py() % num_shards != key[1].as_py():
            search = TreeSearch(KDTree(*_unpack(shard)), query_ids, queries, metric)
            scores, ids, found = search.run(k, (scores[:, -1], ids[:, -1]))
        rows, cols = np.nonzero(found)
        arrays = [
            pa.repeat(key[0], len(rows)),
            rows,
            query_ids[rows],
            ids[rows, cols],
            scores[rows, cols],
        ]
        return pa.table(arrays, ["block", "slot", "query_id", "vec_id", "score"])

    trees_df = materialize(
        vectors_df.groupBy("part").applyInArrow(build_index, _PACKED_SCHEMA)
    )
    assigned_blocks = F.explode(
        F.sequence("part", F.lit(num_blocks - 1), F.lit(num_shards))
    ).alias("block")
    seed_trees = (
        trees_df.filter(F.col("part") < num_blocks)
        .select(assigned_blocks, "arrays")
        .groupBy("block")
    )
    seed_df = materialize(
        queries_df.groupBy("part")
        .cogroup(seed_trees)
        .applyInArrow(search_seed_shard, _PACKED_SCHEMA)
    )

    def replicate(
        packed_df: DataFrame, part_col: str, replica_col: str, num_replicas: int
    ):
        ids = F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        return packed_df.select(
            F.col("part").alias(part_col), ids.alias(replica_col), "arrays"
        ).groupBy("block", "shard")

    pairs = replicate(seed_df, "block", "shard", num_shards).cogroup(
        replicate(trees_df, "shard", "block", num_blocks)
    )
    rank = F.row_number().over(
        Window.partitionBy("block", "slot").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = (
        pairs.applyInArrow(search_other_shard, _RESULT_SCHEMA)
        .withColumn("rank", rank)
        .filter(F.col("rank") <= k)
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")
