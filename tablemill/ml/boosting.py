"""Gradient boosting with squared-error loss on blocks of binned rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import RDD, StorageLevel

from tablemill.ml.ensembles import (
    TreeGrower,
    Tree,
    TreeEnsemble,
    compute_feature_importances,
    build_ensemble_predictor,
)

# Persist residuals at this interval. In between, each pass subtracts the newer trees' predictions from the
# last persisted residuals.
_TREES_PER_STORE = 4
_TREES_PER_CHECKPOINT = 25 * _TREES_PER_STORE


def fit_boosted_trees(
    blocks: RDD, grower: TreeGrower, num_trees: int, max_depth: int, step_size: float
) -> TreeEnsemble:
    """Fit ``num_trees`` trees, each on the residuals of the preceding trees.

    As in MLlib, the first tree has weight 1 and the rest contribute ``step_size`` times the negative gradient,
    which is twice the residual.
    """
    trees = []
    weights = [1.0, *[2 * step_size] * (num_trees - 1)]
    num_bins = grower.binning.sizes
    persisted, num_applied = blocks, 0
    for tree_index in range(num_trees):
        residuals = _compute_residuals(
            persisted,
            build_ensemble_predictor(
                trees[num_applied:], weights[num_applied:], num_bins
            ),
        )
        if tree_index - num_applied == _TREES_PER_STORE:
            residuals.persist(StorageLevel.MEMORY_AND_DISK)
            if tree_index % _TREES_PER_CHECKPOINT == 0:
                residuals.checkpoint()
        active_trees = {tree_index: Tree.root()}
        for level in range(max_depth):
            active_trees = grower.add_level(residuals, active_trees, level)
        trees.append(active_trees[tree_index])
        if residuals.is_cached:
            if persisted is not blocks:
                persisted.unpersist()
            persisted, num_applied = residuals, tree_index
    if persisted is not blocks:
        persisted.unpersist()
    return TreeEnsemble(
        grower.binning,
        trees,
        weights,
        compute_feature_importances(trees, len(num_bins)),
    )


def _compute_residuals(blocks: RDD, predict: Callable) -> RDD:
    # Boosting does not sample rows, so drop the row hashes.
    return blocks.map(lambda block: (block[0], block[1] - predict(block[0]), None))
