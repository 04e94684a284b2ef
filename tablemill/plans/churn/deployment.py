"""Churn model deployment: batch, staged, A/B and streaming inference."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.lookups import (
    FeatureLookup,
    LookupModel,
    fit_with_feature_lookups,
)
from tablemill.features.tables import FeatureTable
from tablemill.functions.columns import all_not_null
from tablemill.ml.linear import LinearModel
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.scoring import (
    InferenceTable,
    LabelledClassifier,
    RuleModel,
    TrafficSplit,
    prediction_counts,
)
from tablemill.ml.trees import TreeClassifier
from tablemill.operators.splitting import filter_splits, with_split
from tablemill.plans.churn.accounts import (
    CLASSES,
    EXPORT_TYPES,
    FEATURES,
    KEY,
    UPDATE_SCHEMA,
    labelled,
    read_accounts,
    filter_complete_features,
)
from tablemill.plans.churn.feature_tables import AVERAGE_CHARGE
from tablemill.plans.churn.models import fit_churn_tree
from tablemill.sources.catalog import Database
from tablemill.sources.files import read_csv_by_header
from tablemill.streaming.scoring import score_and_log_stream
from tablemill.streaming.triggers import read_file_stream
from tablemill.workspace import Workspace

# Hard-coded default models, used when the caller provides none.
DEFAULT_RULE_MODELS = {
    "champion": RuleModel("IF(tenure <= 12 AND monthly_charges > 60, 'Yes', 'No')"),
    "challenger": RuleModel("IF(tenure <= 24 AND monthly_charges > 80, 'Yes', 'No')"),
}
DEFAULT_SCORECARD = LinearModel(
    intercept=-2.0,
    weights={
        "senior_citizen": 0.7,
        "tenure": -0.08,
        "monthly_charges": 0.03,
        "average_charge": 0.015,
    },
    link="logit",
    output="probability",
)


def churn_batch_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Train a shallow tree with feature lookups, score the test accounts by key, and return the inference table.

    Predictions are appended to those of earlier runs. The table is then clustered, registered and analysed.
    """
    workspace = Workspace(spark, "churn_batch", output_dir)
    accounts = filter_complete_features(read_accounts(spark, data_dir))
    table = FeatureTable.create(
        accounts.select(KEY, *FEATURES), workspace.path("features"), [KEY]
    )
    labels = with_split(labelled(accounts).select(KEY, "churned"), KEY)
    tree = TreeClassifier(max_depth=3)
    lookups = [FeatureLookup(table.path)]
    model = fit_with_feature_lookups(
        tree, filter_splits(labels, "train"), KEY, "churned", lookups
    )
    save_model(spark, LabelledClassifier(model, CLASSES), workspace.path("model"))

    scored = load_model(spark, workspace.path("model")).transform(
        filter_splits(labels, "test").select(KEY)
    )
    inference_table = InferenceTable(spark, workspace.path("inferences"))
    inference_table.append(scored.select(KEY, *FEATURES, "prediction"))
    statistics = inference_table.optimize(
        [KEY, "tenure"], Database.of_job(workspace, database), "inferences"
    )
    workspace.report("statistics", [row.asDict() for row in statistics.collect()])
    return inference_table.read()


def train_staged_model(accounts: DataFrame, model_dir: str, max_depth: int = 4) -> None:
    """Fit a tree on all labelled raw accounts with complete features and save it for ``score_account_export``."""
    model = fit_churn_tree(
        filter_complete_features(labelled(accounts)), TreeClassifier(max_depth)
    )
    save_model(accounts.sparkSession, model, model_dir)


def score_account_export(
    spark: SparkSession,
    csv_dir: str,
    model_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Score a CSV export in three persisted stages: ``raw``, ``features`` and ``predictions``.

    Each stage reads the previous stage's output and overwrites its own, so the job is idempotent.
    The raw stage keeps every row. ``model_dir`` can hold any saved churn tree, e.g. from ``train_staged_model``.
    """
    workspace = Workspace(spark, "staged_scoring", output_dir)
    raw = workspace.store(
        "raw", read_csv_by_header(spark, csv_dir, EXPORT_TYPES, multiLine=multi_line)
    )
    features = workspace.store(
        "features", filter_complete_features(raw).select(KEY, *FEATURES)
    )
    scored = load_model(spark, model_dir).transform(features)
    return workspace.store(
        "predictions", scored.select(*features.columns, "prediction")
    )


def churn_ab_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    models: Mapping[str, Any] = DEFAULT_RULE_MODELS,
    shares: Mapping[str, float] | None = None,
) -> DataFrame:
    """Split accounts between models, evenly by default, and return the log of served models and predictions."""
    workspace = Workspace(spark, "churn_ab", output_dir)
    input_cols = [KEY, "tenure", "monthly_charges"]
    traffic_split = TrafficSplit(
        KEY, dict(models), dict(shares or dict.fromkeys(models, 1))
    )
    scored = traffic_split.transform(
        read_accounts(spark, data_dir).filter(all_not_null(input_cols))
    )
    inference_table = InferenceTable(spark, workspace.path("inferences"))
    inference_table.append(scored.select(*input_cols, "model_served", "prediction"))
    workspace.store("prediction_counts", prediction_counts(inference_table.read()))
    return inference_table.read()


def package_update_model(
    accounts: DataFrame, model_dir: str, model: Any = DEFAULT_SCORECARD
) -> None:
    """Save a model for ``score_arriving_updates``, packaged with the two features missing from the update feed."""
    workspace = Workspace(accounts.sparkSession, "update_model", model_dir)
    table = FeatureTable.create(
        accounts.select(KEY, "senior_citizen"), workspace.path("features"), [KEY]
    )
    save_model(
        workspace.spark,
        LookupModel([FeatureLookup(table.path), AVERAGE_CHARGE], model),
        model_dir,
    )


def score_arriving_updates(
    spark: SparkSession,
    updates_dir: str,
    model_dir: str,
    output_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score each update in the available files exactly once, skipping deletes, and return the inference table.

    ``model_dir`` must hold a model saved by ``package_update_model``.
    """
    workspace = Workspace(spark, "update_scoring", output_dir)
    updates = read_file_stream(
        spark, updates_dir, UPDATE_SCHEMA, files_per_batch
    ).filter(~F.col("is_deleted"))
    inference_table = InferenceTable(spark, workspace.path("inferences"))
    score_and_log_stream(
        updates.drop("is_deleted"),
        load_model(spark, model_dir),
        "update_id",
        inference_table,
        workspace.path("checkpoint"),
    )
    return inference_table.read()
