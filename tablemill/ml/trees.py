"""A binary decision tree classifier on numeric features whose leaves can be interpreted as segments.

MLlib trains the tree. This module adds what MLlib lacks: a minimum node size for splitting, a decision rule for
each leaf, and unmerged leaves that keep their own class probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import Any, Literal

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import constant
from tablemill.functions.hashing import SEED
from tablemill.ml.binning import BinCounts
from tablemill.ml.blocks import map_vectors
from tablemill.ml.persistence import saveable
from tablemill.sources import storage
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import generate_folder_path

MAX_DEPTH = 30
# The tree is sent to every task, so larger trees are rejected. Raise ``min_leaf`` or lower the depth to shrink it.
MAX_NODES = 1_000_000
_INLINED_NODES = 63
_LEAF = -1
# The subset of MLlib's saved node schema that this module reads.
_SAVED_NODE_SCHEMA = (
    "id int, impurityStats array<double>, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>"
)


@saveable
@dataclass(frozen=True)
class TreeClassifierModel:
    """A decision tree stored as parallel arrays indexed by node, with the root at index 0.

    A row goes to child ``left`` when its ``feature`` is at most ``threshold``, and otherwise to ``left + 1``.
    ``share`` is the fraction of a node's training rows in class 1, and ``gains`` is the impurity decrease per feature.
    """

    feature: list[int]
    threshold: list[float]
    left: list[int]
    share: list[float]
    depth: list[int]
    gains: list[float]

    @property
    def featureImportances(self) -> DenseVector:
        return DenseVector(np.array(self.gains) / (sum(self.gains) or 1))

    def _leaf_numbers(self) -> list[int]:
        return (np.cumsum(np.equal(self.feature, _LEAF)) - 1).tolist()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the zero-based ``leaf`` ID, the class ``probability`` vector, and ``prediction``, which is 0 on a tie."""
        leaf_expr = (
            self._as_conditions(0)
            if len(self.left) <= _INLINED_NODES
            else self._as_array_walk()
        )
        return (
            # Wrapping the conversion in a generator evaluates it once per row instead of once per tree level.
            df.withColumn("_values", F.explode(F.array(vector_to_array("features"))))
            .withColumn("_leaf", F.explode(F.array(leaf_expr)))
            .withColumn("leaf", F.col("_leaf")[0].cast("int"))
            .withColumn(
                "probability",
                array_to_vector(F.array(1 - F.col("_leaf")[1], F.col("_leaf")[1])),
            )
            .withColumn("prediction", (F.col("_leaf")[1] > 0.5).cast("double"))
            .drop("_values", "_leaf")
        )

    def _as_conditions(self, node: int) -> Column:
        """Compile the subtree at ``node`` into a CASE WHEN expression returning the leaf ID and class 1 probability."""
        if self.feature[node] == _LEAF:
            return constant(
                [self._leaf_numbers()[node], self.share[node]], "array<double>"
            )
        goes_right = F.col("_values")[self.feature[node]] > self.threshold[node]
        left = self.left[node]
        return F.when(goes_right, self._as_conditions(left + 1)).otherwise(
            self._as_conditions(left)
        )

    def _as_array_walk(self) -> Column:
        """Find the leaf ID and class 1 probability by batch traversal, for trees too large to inline in the plan."""
        feature, threshold, left = map(
            np.array, (self.feature, self.threshold, self.left)
        )
        leaf_outputs = np.column_stack([self._leaf_numbers(), self.share])

        def traverse(batch: np.ndarray) -> np.ndarray:
            node_ids = np.zeros(len(batch), int)
            active_rows = np.arange(len(batch))
            while len(
                active_rows := active_rows[feature[node_ids[active_rows]] != _LEAF]
            ):
                parents = node_ids[active_rows]
                node_ids[active_rows] = left[parents] + ~(
                    batch[active_rows, feature[parents]] <= threshold[parents]
                )
            return leaf_outputs[node_ids]

        return map_vectors("_values", traverse, "array<double>")

    def leaf_rules(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return each ``leaf`` with its ``depth`` and the bounds ``<name>_above`` and ``<name>_up_to`` per feature.

        Lower bounds are exclusive and upper bounds are inclusive; null means unbounded.
        """
        leaf_ids = self._leaf_numbers()

        def iter_rules(node: int, bounds: dict[str, float]) -> Iterator[dict]:
            if self.feature[node] == _LEAF:
                yield {"leaf": leaf_ids[node], "depth": self.depth[node], **bounds}
                return
            for child_offset, suffix in enumerate(("up_to", "above")):
                bound = {
                    f"{feature_names[self.feature[node]]}_{suffix}": self.threshold[
                        node
                    ]
                }
                yield from iter_rules(self.left[node] + child_offset, bounds | bound)

        bounds_schema = ", ".join(
            f"{name}_above double, {name}_up_to double" for name in feature_names
        )
        return create_local_dataframe(
            spark, iter_rules(0, {}), f"leaf int, depth int, {bounds_schema}"
        )


@dataclass(frozen=True)
class TreeClassifier:
    """An estimator for 0/1 labels. A node needs ``min_split`` rows to split, and a leaf needs ``min_leaf`` rows."""

    max_depth: int = 5
    criterion: Literal["gini", "entropy"] = "gini"
    min_split: int = 2
    min_leaf: int = 1
    max_bins: int = 64
    seed: int = SEED

    def fit(self, df: DataFrame) -> TreeClassifierModel:
        return self._grow(df, minInstancesPerNode=self.min_leaf, maxBins=self.max_bins)

    def fit_counts(self, bin_counts: BinCounts) -> TreeClassifierModel:
        """Fit a tree on bin counts. Rows in the same bins are indistinguishable, so one weighted row replaces them."""
        tree = self._grow(
            bin_counts.table,
            weightCol="count",
            minWeightFractionPerNode=(self.min_leaf - 0.5) / bin_counts.rows,
            # MLlib samples maxBins squared rows to find split candidates, and the sample must cover every bin.
            maxBins=max(self.max_bins, math.isqrt(bin_counts.distinct) + 1),
        )
        cuts = bin_counts.binning.cuts
        splits = zip(tree.feature, tree.threshold)
        return replace(
            tree,
            threshold=[
                0.0 if feature == _LEAF else float(cuts[feature][int(cut)])
                for feature, cut in splits
            ],
        )

    def _grow(self, df: DataFrame, **tree_params: Any) -> TreeClassifierModel:
        if self.max_depth > MAX_DEPTH:
            raise ValueError(
                f"Spark grows trees to a depth of {MAX_DEPTH} at most, not {self.max_depth}"
            )
        tree_params["maxDepth"] = self.max_depth
        if self.criterion == "gini":
            # On 0/1 labels variance is half the Gini impurity, so the regressor makes the same splits. Unlike
            # the classifier, it does not merge sibling leaves just because they have the same majority class.
            model = DecisionTreeRegressor(seed=self.seed, **tree_params).fit(df)
        else:
            model = DecisionTreeClassifier(
                impurity=self.criterion, seed=self.seed, **tree_params
            ).fit(df)
        if model.numNodes > MAX_NODES:
            raise ValueError(
                f"a tree of {model.numNodes} nodes is too large to send to every task"
            )

        # PySpark does not expose tree nodes, so save the model and read them back.
        model_path = generate_folder_path(df.sparkSession, "tree")
        model.save(model_path)
        nodes_df = df.sparkSession.read.schema(_SAVED_NODE_SCHEMA).parquet(
            storage.join(model_path, "data")
        )
        return self._cut_back(
            {node["id"]: node for node in nodes_df.toArrow().to_pylist()},
            model.numFeatures,
        )

    def _cut_back(
        self, nodes_by_id: dict[int, dict], num_features: int
    ) -> TreeClassifierModel:
        """Prune splits of nodes under ``min_split`` rows. Trees grow top-down, so this is equivalent to pre-pruning."""
        tree = TreeClassifierModel([], [], [], [], [], [0.0] * num_features)
        queue = [(nodes_by_id[0], 0)]
        for node, depth in queue:
            impurity_stats = node["impurityStats"]
            split = node["split"]
            row_count = (
                impurity_stats[0] if self.criterion == "gini" else sum(impurity_stats)
            )
            is_split = node["leftChild"] != _LEAF and row_count >= self.min_split
            # For both estimators, the second impurity statistic, if present, is the count of rows with label 1.
            tree.share.append(sum(impurity_stats[1:2]) / row_count)
            tree.depth.append(depth)
            tree.feature.append(split["featureIndex"] if is_split else _LEAF)
            tree.threshold.append(
                split["leftCategoriesOrThreshold"][0] if is_split else 0.0
            )
            tree.left.append(len(queue) if is_split else _LEAF)
            if is_split:
                if split["numCategories"] > 0:
                    raise ValueError("this tree takes numeric features only")
                tree.gains[split["featureIndex"]] += node["gain"] * row_count
                queue += [
                    (nodes_by_id[node[side]], depth + 1)
                    for side in ("leftChild", "rightChild")
                ]
        return tree
