"""Squared-error tree ensembles for large datasets.

Training data is cached on the executors as blocks of bin indices, about one byte per value. Each Spark job grows all
trees by one level: tasks build histograms per node, feature and bin, which are reduced by tree to select the splits.
For 0/1 labels the squared error is half the Gini impurity, so the same trees also support binary classification.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemill.ml.binning import Binning, feature_values, require_finite
from tablemill.ml.blocks import as_matrix, map_vectors
from tablemill.ml.persistence import saveable

BLOCK_ROWS = 30_000
_ROWS_PER_TASK = 1_500_000
# Histograms up to this total size across all tasks are merged on the driver to avoid a shuffle.
_COLLECTED_BYTES = 16 * 2**20
_TREE_BYTES = 128 * 2**20
# Each histogram bin is a complex number, so one addition updates both the weight (real) and weighted label (imaginary).
_SUM_BYTES = 16
# Gains within this relative tolerance are ties, so floating-point summation order cannot change a split.
_ROUNDING_TOLERANCE = 1e-10
_LEAF = -1
# Lookup table from a 16-bit random value to a row's bootstrap count, which follows a Poisson(1) distribution.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
_BOOTSTRAP_COUNTS = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)

# A batch of rows: bin indices with shape (features, rows), labels, and per-row hashes used for sampling.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def persist_blocks(df: DataFrame, num_rows: int, binning: Binning) -> RDD:
    """Persist ``df`` as an RDD of binned blocks. Expects ``key``, ``features`` and ``label`` columns."""

    def serialize_blocks(blocks: list[Block]) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [pickle.dumps(tuple(map(np.hstack, zip(*blocks))))]}
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            codes = binning.codes(require_finite(as_matrix(batch["values"])))
            labels = require_finite(batch["label"].to_numpy(zero_copy_only=False))
            buffer.append((codes, labels, batch["hash"].to_numpy().view(np.uint64)))
            if sum(len(hashes) for _, _, hashes in buffer) >= BLOCK_ROWS:
                yield serialize_blocks(buffer)
                buffer = []
        if buffer:
            yield serialize_blocks(buffer)

    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        math.ceil(num_rows / (2 * BLOCK_ROWS)),
        cores * math.ceil(num_rows / _ROWS_PER_TASK / cores),
    )
    values_df = df.select(
        feature_values(), "label", F.xxhash64("key", "features").alias("hash")
    )
    packed_df = values_df.coalesce(num_partitions).mapInArrow(
        pack_batches, "block binary"
    )
    return packed_df.rdd.map(lambda row: pickle.loads(row.block)).persist(
        StorageLevel.MEMORY_AND_DISK
    )


@saveable
@dataclass(frozen=True)
class Tree:
    """A decision tree stored as parallel node arrays in breadth-first order.

    ``value`` is the node's mean label. Internal nodes also have a split ``feature``, the reduction in squared error
    as ``gain``, and one digit per bin in ``sides``: 0 for the left child and 1 for the right.
    """

    feature: np.ndarray
    sides: list[str]
    value: np.ndarray
    gain: np.ndarray
    depth: np.ndarray

    @classmethod
    def root(cls) -> Tree:
        return cls(np.array([_LEAF]), [""], np.zeros(1), np.zeros(1), np.zeros(1, int))

    def cut_back(self, depth: int) -> Tree:
        """Return the tree pruned to ``depth``."""
        level_start, num_nodes = np.searchsorted(self.depth, [depth, depth + 1])
        return Tree(
            np.pad(
                self.feature[:level_start],
                (0, num_nodes - level_start),
                constant_values=_LEAF,
            ),
            self.sides[:level_start] + [""] * (num_nodes - level_start),
            self.value[:num_nodes],
            np.pad(self.gain[:level_start], (0, num_nodes - level_start)),
            self.depth[:num_nodes],
        )

    def routes(self, num_bins: np.ndarray) -> RoutingTable:
        """Build lookup tables for traversal. Leaves use the feature with the fewest bins and point to themselves."""
        is_split = self.feature != _LEAF
        feature = np.where(is_split, self.feature, num_bins.argmin())
        leaf_sides = "0" * num_bins.min()
        child = np.where(
            is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split))
        )
        widths = num_bins[feature]
        digits = np.frombuffer(
            "".join(sides or leaf_sides for sides in self.sides).encode(), np.uint8
        ) - ord("0")
        target = (np.repeat(child, widths) + digits).astype(
            np.min_scalar_type(len(is_split))
        )
        return RoutingTable(feature, np.cumsum(widths) - widths, target, self.depth[-1])


class RoutingTable(NamedTuple):
    """Tree traversal tables: a row's next node is ``target[start + bin]``, using its bin for the node's ``feature``."""

    feature: np.ndarray
    start: np.ndarray
    target: np.ndarray
    levels: int

    def leaves(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        feature_offsets = self.feature * codes.shape[1]
        target = self.target.astype(np.intp)
        node = _pick(target, _pick(codes[self.feature[0]], rows))
        for _ in range(1, self.levels):
            node = _pick(
                target,
                _pick(self.start, node)
                + _pick(codes, _pick(feature_offsets, node) + rows),
            )
        return node


@saveable
@dataclass(frozen=True)
class TreeEnsemble:
    """A model that predicts the weighted sum of its trees. For a classifier, this is the probability of class 1."""

    binning: Binning
    trees: list[Tree]
    weights: list[float]
    importances: np.ndarray
    is_classifier: bool = False

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(self.importances)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column and, for classifiers, a class ``probability`` vector."""
        binning = self.binning
        predict = build_ensemble_predictor(self.trees, self.weights, self.binning.sizes)
        score = map_vectors(
            feature_values(), lambda values: predict(binning.codes(values)), "double"
        )
        scored_df = df.withColumn("prediction", score)
        prob = F.least("prediction", F.lit(1.0))
        if not self.is_classifier:
            return scored_df
        return scored_df.withColumns(
            {
                "probability": array_to_vector(F.array(1 - prob, prob)),
                "prediction": (prob > 0.5).cast("double"),
            }
        )


def build_ensemble_predictor(
    trees: Iterable[Tree], weights: Iterable[float], num_bins: np.ndarray
) -> Callable:
    """Return a function that maps binned rows to the weighted sum of their leaf values."""
    tables = [
        (tree.routes(num_bins), weight * tree.value)
        for tree, weight in zip(trees, weights)
    ]

    def predict(codes: np.ndarray) -> np.ndarray:
        rows = np.arange(codes.shape[1])
        return sum(
            _pick(values, routes.leaves(codes, rows)) for routes, values in tables
        )

    return predict


def compute_feature_importances(trees: Iterable[Tree], num_features: int) -> np.ndarray:
    """Return each feature's fraction of the total reduction in squared error."""
    gains = sum(
        np.bincount(tree.feature.clip(0), tree.gain, num_features) for tree in trees
    )
    return gains / (gains.sum() or 1)


def fits_in_task_memory(depth: int, total_bins: int) -> bool:
    """Return whether a tree's last-level histograms fit in one task, given ``total_bins`` across all features."""
    return 2 ** (depth - 1) * total_bins * _SUM_BYTES <= _TREE_BYTES


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees using ``features`` random candidate features per node and optional ``bootstrap`` row sampling.

    Sampling is determined by ``seed`` and the tree ID, so a tree is unaffected by which others are trained with it.
    """

    binning: Binning
    features: int
    min_leaf: int
    bootstrap: bool
    seed: int

    def add_level(
        self, blocks: RDD, trees: Mapping[int, Tree], depth: int
    ) -> dict[int, Tree]:
        """Split the nodes at ``depth`` in one pass over the blocks. ``trees`` is keyed by tree ID."""
        active_trees = {
            tree_id: tree for tree_id, tree in trees.items() if tree.depth[-1] == depth
        }
        if not active_trees:
            return dict(trees)

        def build_histograms(
            partition: Iterator[Block],
        ) -> Iterator[tuple[int, np.ndarray]]:
            local_blocks = list(partition) if len(active_trees) > 1 else partition
            return (
                (tree_id, self._sums(local_blocks, tree_id, tree))
                for tree_id, tree in active_trees.items()
            )

        def split_nodes(keyed_histograms: tuple[int, np.ndarray]) -> tuple[int, dict]:
            tree_id, histograms = keyed_histograms
            return tree_id, vars(
                self._split(histograms, tree_id, active_trees[tree_id])
            )

        hist_rdd = blocks.mapPartitions(build_histograms)
        num_partitions = blocks.getNumPartitions()
        total_bins = (
            len(active_trees) * 2**depth * self.features * self.binning.sizes.mean()
        )
        if num_partitions * total_bins * _SUM_BYTES <= _COLLECTED_BYTES:
            updates = map(split_nodes, hist_rdd.reduceByKeyLocally(np.add).items())
        else:
            updates = (
                hist_rdd.reduceByKey(np.add, min(num_partitions, len(active_trees)))
                .map(split_nodes)
                .collect()
            )
        return {**trees, **{tree_id: Tree(**fields) for tree_id, fields in updates}}

    def _layout(self, tree_id: int, tree: Tree) -> tuple[np.ndarray, np.ndarray, int]:
        """Return each last-level node's candidate features and histogram offsets, plus the total number of bins."""
        depth = tree.depth[-1]
        num_bins = self.binning.sizes
        rng = np.random.default_rng([self.seed % 2**64, tree_id, depth + 1])
        order = rng.random(
            (np.count_nonzero(tree.depth == depth), len(num_bins))
        ).argsort(axis=1)
        candidates = np.sort(order[:, : self.features], axis=1)
        ends = np.cumsum(num_bins[candidates]).reshape(candidates.shape)
        return candidates, ends - num_bins[candidates], ends[-1, -1]

    def _drawn(
        self, labels: np.ndarray, hashes: np.ndarray, tree_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of a block's rows sampled for a tree, and each row's histogram contribution."""
        if not self.bootstrap:
            return np.arange(len(labels)), 1 + 1j * labels
        multiplier = (
            np.random.SeedSequence([self.seed % 2**64, tree_id]).generate_state(
                1, np.uint64
            )
            | 1
        )
        sample_counts = _pick(
            _BOOTSTRAP_COUNTS, (hashes * multiplier >> 48).view(np.int64)
        )
        rows = np.flatnonzero(sample_counts > 0)
        stats = _pick(sample_counts, rows).astype(complex)
        stats.imag = stats.real * _pick(labels, rows)
        return rows, stats

    def _sums(self, blocks: Iterable[Block], tree_id: int, tree: Tree) -> np.ndarray:
        candidates, starts, size = self._layout(tree_id, tree)
        routes = tree.routes(self.binning.sizes)
        hist = np.zeros(size, complex)
        level_start = len(tree.depth) - len(candidates)
        for codes, labels, hashes in blocks:
            rows, stats = self._drawn(labels, hashes, tree_id)
            node = routes.leaves(codes, rows) - level_start
            if len(active := np.flatnonzero(node >= 0)) < len(node):
                rows = _pick(rows, active)
                stats = _pick(stats, active)
                node = _pick(node, active)
            if self.features == len(codes):
                start = _pick(starts[:, 0], node)
                for offset, bins in zip(starts[0], codes):
                    np.add.at(
                        hist[offset:],
                        start + (bins if len(rows) == len(bins) else _pick(bins, rows)),
                        stats,
                    )
            else:
                for feature_offsets, start in zip(candidates.T * len(labels), starts.T):
                    np.add.at(
                        hist,
                        _pick(start, node)
                        + _pick(codes, _pick(feature_offsets, node) + rows),
                        stats,
                    )
        return hist

    def _split(self, histograms: np.ndarray, tree_id: int, tree: Tree) -> Tree:
        candidates, starts, _ = self._layout(tree_id, tree)
        num_nodes = len(candidates)
        num_bins = self.binning.sizes
        level_start = len(tree.depth) - len(candidates)
        best_features = np.full(num_nodes, _LEAF)
        sides = np.full(num_nodes, "", object)
        gains = np.zeros(num_nodes)
        child_sums = np.zeros((num_nodes, 2), complex)
        means = np.zeros(num_nodes)
        for feature in np.unique(candidates):
            nodes, slot = np.nonzero(candidates == feature)
            hist = histograms[starts[nodes, slot, None] + np.arange(num_bins[feature])]
            means[nodes] = _mean(hist.sum(axis=1))
            gain, goes_right, split_sums = self._best_cuts(
                hist, is_text=feature >= len(self.binning.cuts)
            )
            is_better = gain > gains[nodes] * (1 + _ROUNDING_TOLERANCE)
            nodes = nodes[is_better]
            digits = goes_right[is_better].astype(np.uint32) + ord("0")
            best_features[nodes], gains[nodes], child_sums[nodes] = (
                feature,
                gain[is_better],
                split_sums[is_better],
            )
            sides[nodes] = digits.ravel().view(f"U{num_bins[feature]}")
        child_values = _mean(child_sums[best_features != _LEAF].ravel())
        return Tree(
            np.concatenate(
                [
                    tree.feature[:level_start],
                    best_features,
                    np.full(len(child_values), _LEAF),
                ]
            ),
            [*tree.sides[:level_start], *sides, *[""] * len(child_values)],
            np.concatenate([tree.value[:level_start], means, child_values]),
            np.concatenate(
                [tree.gain[:level_start], gains, np.zeros(len(child_values))]
            ),
            np.concatenate(
                [tree.depth, np.full(len(child_values), tree.depth[-1] + 1)]
            ),
        )

    def _best_cuts(
        self, hist: np.ndarray, is_text: bool
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the gain, right-child bin mask and child sums of each node's best split on one feature."""
        bin_rank = np.arange(hist.shape[1])
        if is_text:
            # The optimal categorical split is a threshold on the categories sorted by mean label.
            order = np.where(hist.real > 0, _mean(hist), np.inf).argsort(
                axis=1, kind="stable"
            )
            hist = np.take_along_axis(hist, order, axis=1)
            bin_rank = order.argsort(axis=1)
        left = hist.cumsum(axis=1)
        total = left[:, -1:]
        right = total - left
        diff = np.abs(_mean(left) - _mean(right))
        valid = (np.minimum(left.real, right.real) >= self.min_leaf) & (
            diff > _ROUNDING_TOLERANCE * np.abs(_mean(total))
        )
        gain = np.where(
            valid, diff**2 * left.real * right.real / np.maximum(total.real, 1), 0
        )
        split_idx = (
            gain >= gain.max(axis=1, keepdims=True) * (1 - _ROUNDING_TOLERANCE)
        ).argmax(axis=1)
        best_idx = np.arange(len(hist)), split_idx
        return (
            gain[best_idx],
            bin_rank > split_idx[:, None],
            np.column_stack([left[best_idx], right[best_idx]]),
        )


def _pick(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and "wrap" is much faster than the default bounds-checking mode.
    return values.take(indices, mode="wrap")


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums.imag / np.maximum(sums.real, 1)
