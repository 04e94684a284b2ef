"""Global and per-device models of sensor readings."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null
from tablemill.functions.hashing import assign_fold
from tablemill.ml.blocks import FactoredMoments, LinearFit
from tablemill.ml.grouped_custom import Learner, fit_per_group
from tablemill.ml.grouped_forest import GroupModelStore, fit_forest_per_group
from tablemill.ml.grouped_linear import fit_linear_per_group, score_linear_per_group
from tablemill.ml.linear import cross_val_predict
from tablemill.ml.metrics import regression_metrics
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.tracking import ExperimentTracker
from tablemill.operators.joins import broadcast_if_small
from tablemill.operators.quantiles import QUARTILES, approximate_quantiles
from tablemill.operators.splitting import SPLIT_COL, filter_splits, with_split
from tablemill.sources.files import create_local_dataframe, read_table
from tablemill.workspace import Workspace, materialize

DEVICE_COL = "device_id"
KEY = "record_id"
FEATURES = ["feature_1", "feature_2", "feature_3"]
LABEL_COL = "label"


def _read_device_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_readings")


def readings_approx_quartiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the feature and label quartiles to within ``rank_error`` in a single scan, without sorting."""
    quantiles = approximate_quantiles(
        _read_device_readings(spark, data_dir),
        [*FEATURES, LABEL_COL],
        [*QUARTILES.values()],
        rank_error,
    )
    exploded = quantiles.withColumn(
        "quartile", F.explode(F.sequence(F.lit(1), F.lit(len(QUARTILES))))
    )
    estimate = F.try_element_at("estimates", "quartile").alias("estimate")
    return exploded.select("column_name", "quartile", "value_count", estimate)


def readings_cross_validation(
    spark: SparkSession, data_dir: str, num_folds: int = 5
) -> DataFrame:
    """Cross-validate one linear model across all devices and return held-out metrics per fold, plus a "mean" row."""
    readings = _read_device_readings(spark, data_dir).withColumn(
        "fold", assign_fold(KEY, num_folds)
    )
    metrics = regression_metrics(
        cross_val_predict(readings, FEATURES, LABEL_COL, "fold", num_folds),
        LABEL_COL,
        by=["fold"],
    )
    metrics_by_fold = {row.fold: row.asDict() for row in metrics.collect()}
    per_fold_df = create_local_dataframe(
        spark,
        [
            {"rows": 0, **metrics_by_fold.get(fold, {}), "fold": str(fold)}
            for fold in range(num_folds)
        ],
        "fold string, rows bigint, rmse double, mae double, r2 double",
    )
    mean_df = per_fold_df.agg(
        F.lit("mean"), F.sum("rows"), F.avg("rmse"), F.avg("mae"), F.avg("r2")
    )
    return per_fold_df.union(mean_df).withColumnRenamed("rows", "held_out")


def device_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least squares model per device and return its coefficients, or nulls if the solution is not unique."""
    models = fit_linear_per_group(
        _read_device_readings(spark, data_dir), [DEVICE_COL], FEATURES, LABEL_COL, KEY
    )
    weight_cols = (
        F.col("weights")[i].alias(f"weight_{i + 1}") for i in range(len(FEATURES))
    )
    return models.select(DEVICE_COL, "n_used", "intercept", *weight_cols, "mse")


def device_linear_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each reading with its device's linear model, including the residual to help detect sensor drift."""
    readings = _read_device_readings(spark, data_dir)
    models = materialize(
        fit_linear_per_group(readings, [DEVICE_COL], FEATURES, LABEL_COL, KEY)
    )
    scored = score_linear_per_group(
        readings, broadcast_if_small(models), [DEVICE_COL], FEATURES
    )
    return scored.select(
        KEY,
        DEVICE_COL,
        "prediction",
        (F.col(LABEL_COL) - F.col("prediction")).alias("residual"),
    )


def _quadratic_terms(features: pd.DataFrame) -> np.ndarray:
    design_matrix = np.column_stack([np.ones(len(features)), features])
    left_idx, right_idx = np.triu_indices(design_matrix.shape[1])
    return design_matrix[:, left_idx[1:]] * design_matrix[:, right_idx[1:]]


@dataclass(frozen=True)
class QuadraticModel:
    fit: LinearFit

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return self.fit.intercept + _quadratic_terms(features) @ self.fit.weights


class QuadraticLearner:
    """Default learner: least squares regression on degree-2 polynomial features."""

    def summarize(self, features: pd.DataFrame, labels: pd.Series) -> FactoredMoments:
        return FactoredMoments.of(np.column_stack([_quadratic_terms(features), labels]))

    def merge(self, left: FactoredMoments, right: FactoredMoments) -> FactoredMoments:
        return left + right

    def finish(self, summary: FactoredMoments) -> QuadraticModel:
        return QuadraticModel(summary.least_squares())


def device_custom_models(
    spark: SparkSession, data_dir: str, learner: Learner = QuadraticLearner()
) -> DataFrame:
    """Fit ``learner`` on each device's training split and return metrics by device and split."""
    readings = with_split(_read_device_readings(spark, data_dir), KEY)
    models = fit_per_group(
        filter_splits(readings, "train"), DEVICE_COL, KEY, FEATURES, LABEL_COL, learner
    )
    scored = models.transform(readings).where(all_not_null([LABEL_COL, "prediction"]))
    metrics = regression_metrics(scored, LABEL_COL, by=[DEVICE_COL, SPLIT_COL])
    return metrics.select(
        DEVICE_COL, SPLIT_COL, F.col("rows").alias("readings"), "rmse", "r2"
    )


def device_forest_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_trees: int = 16,
    max_depth: int = 7,
) -> DataFrame:
    """Train and save one random forest per device, logging each as a child of a single parent run."""
    workspace = Workspace(spark, "device_forests", output_dir)
    tracker = ExperimentTracker(spark, workspace.folder)
    with tracker.start(
        "device_forests", trees=num_trees, max_depth=max_depth
    ) as parent_run:
        forests = fit_forest_per_group(
            _read_device_readings(spark, data_dir),
            DEVICE_COL,
            KEY,
            FEATURES,
            LABEL_COL,
            num_trees,
            max_depth,
        )
        saved_models = GroupModelStore(spark, workspace.path("forests")).add(forests)
        device_id = F.col(DEVICE_COL).cast("string")
        child_runs = saved_models.select(
            F.concat(F.lit("device_"), device_id).alias("run_name"),
            F.create_map(F.lit("mse"), "mse").alias("metrics"),
            F.create_map(F.lit("device"), device_id).alias("tags"),
            F.col("model_ref").alias("model_path"),
        )
        tracker.append_children(parent_run, child_runs)
    return saved_models.select(
        DEVICE_COL, "n_used", "label_variance", "mse", "model_ref"
    )


def device_routed_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forests_dir: str | None = None,
) -> DataFrame:
    """Score each reading with the latest saved random forest for its device.

    Forests are loaded from ``forests_dir``, or trained if it is not given, and saved as a single model that routes
    rows by device.
    """
    workspace = Workspace(spark, "device_scoring", output_dir)
    readings = _read_device_readings(spark, data_dir)
    store = GroupModelStore(spark, forests_dir or workspace.path("forests"))
    if forests_dir is None:
        store.add(fit_forest_per_group(readings, DEVICE_COL, KEY, FEATURES, LABEL_COL))
    save_model(spark, store.newest(), workspace.path("model"))
    return (
        load_model(spark, workspace.path("model"))
        .transform(readings.drop(LABEL_COL))
        .select(KEY, DEVICE_COL, "prediction")
    )
