"""Fit a user-defined learner per group on all of the group's rows, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tablemill.functions.columns import all_not_null
from tablemill.ml.persistence import saveable
from tablemill.ml.routing import ROWS_PER_PART, GroupPartitions, score_by_group
from tablemill.ml.scoring import Predictor
from tablemill.workspace import materialize_columns


class Learner(Protocol):
    """Trains in map, reduce and finalize steps so no task needs all rows. Summary size must not grow with row count."""

    def summarize(self, features: pd.DataFrame, labels: pd.Series) -> Any: ...

    def merge(self, left: Any, right: Any) -> Any: ...

    def finish(self, summary: Any) -> Predictor: ...


@saveable
@dataclass(frozen=True)
class GroupPredictors:
    """Pickled per-group predictors exposed as one model. Scoring executes their code, so only load trusted models.

    ``models`` has one row per group, with ``n_used`` and ``predictor`` columns.
    """

    by: str
    key: str
    features: list[str]
    models: DataFrame

    def transform(self, df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
        """Add a ``prediction`` column, which is null if the group has no model or any feature is null."""

        def predict(pickled_model: pa.Scalar, batch: pa.Table) -> np.ndarray:
            return cloudpickle.loads(pickled_model.as_py()).predict(batch.to_pandas())

        models_df = self.models.select(self.by, "predictor")
        return score_by_group(
            df, models_df, self.key, self.features, predict, rows_per_part
        )


def fit_per_group(
    df: DataFrame,
    by: str,
    key: str,
    features: Sequence[str],
    label: str,
    learner: Learner,
    rows_per_part: int = ROWS_PER_PART,
) -> GroupPredictors:
    """Fit one predictor per group, skipping rows with nulls. ``rows_per_part`` only controls task size."""
    features = list(features)
    train_df = df.where(all_not_null([by, *features, label])).select(
        by, key, *features, label
    )

    def summarize(partition: pa.Table) -> tuple[int, Any]:
        partition = partition.sort_by(key)
        return partition.num_rows, learner.summarize(
            partition.select(features).to_pandas(), partition[label].to_pandas()
        )

    models_df = GroupPartitions.deal(train_df, [by], key, rows_per_part).reduce(
        summarize,
        lambda left, right: (left[0] + right[0], learner.merge(left[1], right[1])),
        lambda acc: (acc[0], cloudpickle.dumps(learner.finish(acc[1]))),
        "n_used bigint, predictor binary",
    )
    return GroupPredictors(by, key, features, materialize_columns(models_df))
