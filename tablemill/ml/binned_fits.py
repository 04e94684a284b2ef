"""Fit tree models on a large table, binning it once and reusing the result across hyperparameter settings."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Hashable, Sequence
from typing import Any

from pyspark import RDD
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.param import Params
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablemill.ml.binning import BinCounts, Binning
from tablemill.ml.boosting import fit_boosted_trees
from tablemill.ml.ensembles import (
    TreeGrower,
    Tree,
    TreeEnsemble,
    fits_in_task_memory,
    compute_feature_importances,
    persist_blocks,
)
from tablemill.ml.trees import TreeClassifier

_TREE_PARAMS = {
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "featureSubsetStrategy",
    "seed",
    "cacheNodeIds",
}
_FEATURES_TRIED = {
    "all": float,
    "sqrt": math.sqrt,
    "log2": math.log2,
    "onethird": lambda num_features: num_features / 3,
}


class BinnedRows:
    """Training rows (``key``, ``features``, ``label``) with a thread-safe cache of results shared between fits.

    Each feature vector holds ``numbers`` numeric features, followed by categorical features whose cardinalities
    are given by ``cardinalities``.
    """

    def __init__(self, rows: DataFrame, numbers: int, cardinalities: Sequence[int]):
        self.rows = rows
        self._numbers = numbers
        self._categories = cardinalities
        self._made: dict[Hashable, Any] = {}
        self._locks: dict[Hashable, threading.Lock] = {}

    def fit(self, estimator: Any) -> Any | None:
        """Fit ``estimator`` on the binned data, or return None if it must be fitted on the original rows."""
        if type(estimator) is RandomForestClassifier and self._suits(
            estimator, "numTrees"
        ):
            return (
                self._forest(estimator, is_classifier=True)
                if self._census().has_two_classes
                else None
            )
        if type(estimator) is RandomForestRegressor and self._suits(
            estimator, "numTrees"
        ):
            return self._forest(estimator, is_classifier=False)
        if type(estimator) is GBTRegressor and self._suits(
            estimator, "maxIter", "stepSize"
        ):
            blocks = self._blocks(estimator.getMaxBins())
            grower = self._growth(estimator, "all", bootstrap=False)
            return fit_boosted_trees(
                blocks,
                grower,
                estimator.getMaxIter(),
                estimator.getMaxDepth(),
                estimator.getStepSize(),
            )
        if (
            type(estimator) is TreeClassifier
            and not self._categories
            and 2 * estimator.min_leaf <= self._census().rows
        ):
            return estimator.fit_counts(self._counts(estimator.max_bins))
        return None

    def _suits(self, estimator: Params, *extra_params: str) -> bool:
        max_depth = estimator.getMaxDepth()
        total_bins = self._numbers * estimator.getMaxBins() + sum(self._categories)
        return (
            {param.name for param in estimator.params if estimator.isSet(param)}
            <= {*_TREE_PARAMS, *extra_params}
            and estimator.getFeatureSubsetStrategy() in {"auto", *_FEATURES_TRIED}
            and max_depth > 0
            and fits_in_task_memory(max_depth, total_bins)
        )

    def _lock(self, key: Hashable) -> threading.Lock:
        return self._locks.setdefault(key, threading.Lock())

    def _once(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        with self._lock(key):
            if key not in self._made:
                self._made[key] = compute()
            return self._made[key]

    def _census(self) -> Row:
        aggregates = F.count("*").alias("rows"), F.bool_and(
            F.col("label").isin(0, 1)
        ).alias("has_two_classes")
        stats = self._once("census", lambda: self.rows.agg(*aggregates).first())
        if not stats.rows:
            raise ValueError("there are no rows to fit on")
        return stats

    def _binning(self, max_bins: int) -> Binning:
        num_rows = self._census().rows
        return self._once(
            ("binning", max_bins),
            lambda: Binning.fit(self.rows, num_rows, self._categories, max_bins),
        )

    def _blocks(self, max_bins: int) -> RDD:
        return self._once(
            ("blocks", max_bins),
            lambda: persist_blocks(
                self.rows, self._census().rows, self._binning(max_bins)
            ),
        )

    def _counts(self, max_bins: int) -> BinCounts:
        return self._once(
            ("counts", max_bins),
            lambda: BinCounts.of(self.rows, self._binning(max_bins)),
        )

    def _growth(
        self, estimator: Params, default_strategy: str, bootstrap: bool
    ) -> TreeGrower:
        binning = self._binning(estimator.getMaxBins())
        get_subset_size = _FEATURES_TRIED.get(
            estimator.getFeatureSubsetStrategy(), _FEATURES_TRIED[default_strategy]
        )
        subset_size = max(math.ceil(get_subset_size(len(binning.sizes))), 1)
        return TreeGrower(
            binning,
            subset_size,
            estimator.getMinInstancesPerNode(),
            bootstrap,
            estimator.getSeed(),
        )

    def _forest(self, estimator: Params, is_classifier: bool) -> TreeEnsemble:
        """Fit a random forest, growing only the levels that are not already cached.

        A smaller forest equals the first trees of any larger one, truncated to its depth.
        """
        num_trees = estimator.getNumTrees()
        max_depth = estimator.getMaxDepth()
        max_bins = estimator.getMaxBins()
        grower = self._growth(
            estimator,
            "all" if num_trees == 1 else "sqrt" if is_classifier else "onethird",
            bootstrap=True,
        )
        with self._lock(
            key := ("forest", max_bins, grower.features, grower.min_leaf, grower.seed)
        ):
            cached_trees, depths = self._made.setdefault(key, ({}, {}))
            for level in range(max_depth):
                pending = {
                    i: cached_trees.get(i) or Tree.root()
                    for i in range(num_trees)
                    if depths.get(i, 0) == level
                }
                cached_trees.update(
                    grower.add_level(self._blocks(max_bins), pending, level)
                )
                depths.update(dict.fromkeys(pending, level + 1))
            trees = [cached_trees[i].cut_back(max_depth) for i in range(num_trees)]
        importances = sum(
            compute_feature_importances([tree], len(grower.binning.sizes))
            for tree in trees
        )
        return TreeEnsemble(
            grower.binning,
            trees,
            [1 / num_trees] * num_trees,
            importances / (importances.sum() or 1),
            is_classifier,
        )
