"""Fit MLlib estimators on DataFrame columns and score DataFrames with the fitted models."""

from __future__ import annotations

import math
import threading
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.hashing import SEED, key_hash
from tablemill.ml.binned_fits import BinnedRows
from tablemill.ml.design import FeatureEncoder
from tablemill.ml.persistence import saveable
from tablemill.workspace import materialize

# Iterative estimators run hundreds of short stages, so each task needs enough rows to amortize its startup cost.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 500_000
# Scale out to this many tasks before growing partitions beyond MIN_ROWS_PER_TASK.
_EARLY_TASKS = 32
_SHALLOW_DEPTH = 5
# At or above this row count, tree estimators share one binned copy of the data instead of each building its own.
MIN_BINNED_ROWS = 100_000


def num_training_partitions(row_count: int) -> int:
    """Return the training partition count. Sampling is per partition, so this must not depend on cluster size."""
    return max(
        min(_EARLY_TASKS, row_count // MIN_ROWS_PER_TASK),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


@saveable
@dataclass(frozen=True)
class TabularModel:
    """A fitted model bundled with the encoder for its input columns."""

    encoder: FeatureEncoder
    fitted: Any
    one_hot: bool = False
    log_target: bool = False

    def knows(self) -> Column:
        """Return whether all of a row's categories were seen in training. Other rows are scored less reliably."""
        return self.encoder.knows()

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``; a classifier also adds its ``probabilities`` and the ``probability`` of class 1."""
        return self.score_vectors(self.encoder.vectorize(df, self.one_hot))

    def score_vectors(self, features_df: DataFrame) -> DataFrame:
        scored_df = self.fitted.transform(features_df).drop("features", "rawPrediction")
        if self.log_target:
            return scored_df.withColumn("prediction", F.exp("prediction"))
        if "probability" not in set(scored_df.columns) - set(features_df.columns):
            return scored_df
        return scored_df.withColumn(
            "probabilities", vector_to_array("probability")
        ).withColumns(
            {
                "probability": F.coalesce(F.get("probabilities", 1), F.lit(0.0)),
                "prediction": F.col("prediction").cast("int"),
            }
        )

    def importances(self) -> dict[str, float]:
        """Return a tree model's impurity-based importance per input column, descending, with ties broken by name."""
        importances = dict.fromkeys(self.encoder.columns, 0.0)
        for column, importance in zip(
            self.encoder.slots(self.one_hot), self.fitted.featureImportances.toArray()
        ):
            importances[column] += float(importance)
        return dict(sorted(importances.items(), key=lambda item: (-item[1], item[0])))


@dataclass(frozen=True)
class TrainingSet:
    """Training data that is encoded and materialized once for reuse across fits.

    ``rows`` has ``key``, ``key_hash``, ``features``, the training ``label`` and the ``actual`` value for evaluation.
    It is partitioned and sorted by key, so a seeded fit does not depend on the input's order or partitioning.
    """

    encoder: FeatureEncoder
    rows: DataFrame
    row_count: int
    one_hot: bool
    log_target: bool = False
    _binned: list[BinnedRows] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _lock: threading.Lock = field(
        default_factory=threading.Lock, init=False, repr=False, compare=False
    )

    @classmethod
    def build(
        cls,
        train_df: DataFrame,
        key_col: str,
        feature_cols: Sequence[str],
        label_col: str,
        one_hot: bool = False,
    ) -> TrainingSet:
        """Encode ``train_df``, which must have no missing values in the label or any numeric feature.

        String columns are index-encoded, which suits trees. Set ``one_hot`` for the encoding linear models need.
        """
        row_count = train_df.count()
        if not row_count:
            raise ValueError("there are no rows to fit on")
        num_partitions = num_training_partitions(row_count)
        encoder = FeatureEncoder.fit(train_df, feature_cols)
        partitioned_df = train_df.select(
            *dict.fromkeys([key_col, *feature_cols, label_col])
        ).repartition(num_partitions, key_col)
        actual = F.col(label_col).cast("double")
        encoded_df = encoder.vectorize(
            partitioned_df.sortWithinPartitions(key_col), one_hot
        ).select(
            F.col(key_col).alias("key"),
            key_hash(key_col).alias("key_hash"),
            "features",
            actual.alias("label"),
            actual.alias("actual"),
        )
        return cls(encoder, materialize(encoded_df), row_count, one_hot)

    def with_log_target(self) -> TrainingSet:
        """Return a copy that trains on the log of a positive label. Predictions are on the original scale."""
        return replace(
            self, rows=self.rows.withColumn("label", F.log("actual")), log_target=True
        )

    def folds(self, num_folds: int, seed: int = SEED) -> list[Column]:
        """Return the holdout predicate for each of ``num_folds`` cross-validation folds."""
        hashed_key = F.col("key_hash") if seed == SEED else key_hash("key", seed)
        return [hashed_key % num_folds == fold for fold in range(num_folds)]

    def fit(self, estimator: Any, where: Column | None = None) -> TabularModel:
        """Fit an estimator that reads ``features`` and ``label``, optionally filtering the rows by ``where``.

        With at least ``MIN_BINNED_ROWS`` rows, common tree estimators are fitted by ``BinnedRows``, which uses the
        same hyperparameters but samples differently from MLlib. Fits on the same rows then reuse the binned data.
        """
        if isinstance(estimator, Params) and estimator.hasParam("maxBins"):
            estimator = self._suited_tree_learner(estimator)
        train_df = self.rows if where is None else self.rows.filter(where)
        model = None
        if self.row_count >= MIN_BINNED_ROWS and not (
            self.one_hot and self.encoder.categories
        ):
            model = self._binned_rows(train_df).fit(estimator)
        return TabularModel(
            self.encoder,
            model or estimator.fit(train_df),
            self.one_hot,
            self.log_target,
        )

    def _binned_rows(self, df: DataFrame) -> BinnedRows:
        with self._lock:
            for binned in self._binned:
                if binned.rows.sameSemantics(df):
                    return binned
            cardinalities = [
                len(values) + 1 for values in self.encoder.categories.values()
            ]
            self._binned.append(
                BinnedRows(df, len(self.encoder.numbers), cardinalities)
            )
            return self._binned[-1]

    def _suited_tree_learner(self, learner: Params) -> Params:
        # A tree needs one bin per category, plus one for unseen categories.
        max_bins = max(
            [
                learner.getMaxBins(),
                *(len(values) + 1 for values in self.encoder.categories.values()),
            ]
        )
        # Without cached node IDs, each row traverses every tree from the root again at each level.
        is_deep_forest = (
            learner.hasParam("numTrees") and learner.getMaxDepth() > _SHALLOW_DEPTH
        )
        return learner.copy(
            {
                learner.maxBins: max_bins,
                learner.cacheNodeIds: is_deep_forest or learner.getCacheNodeIds(),
            }
        )
