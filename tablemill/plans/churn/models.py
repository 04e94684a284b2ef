"""Training jobs for churn classifiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.lookups import FeatureLookup, LookupModel, assemble_features
from tablemill.features.tables import FeatureTable
from tablemill.functions.hashing import TRAIN_TEST
from tablemill.ml.auto import TIME_LIMIT_SECONDS, auto_classify
from tablemill.ml.metrics import classification_metrics, confusion_matrix
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.scoring import LabelledClassifier
from tablemill.ml.search import MAXIMIZE_F1, sample_params, tune
from tablemill.ml.tracking import ExperimentTracker
from tablemill.ml.training import TrainingSet
from tablemill.ml.trees import MAX_DEPTH, TreeClassifier
from tablemill.operators.splitting import SPLIT_COL, filter_splits, with_split
from tablemill.plans.churn.accounts import (
    CLASSES,
    FEATURES,
    KEY,
    TRAIN_VAL_TEST_RATIOS,
    has_churned,
    labelled,
    read_accounts,
    filter_complete_features,
)
from tablemill.sources.files import table_path
from tablemill.workspace import Workspace, materialize

TRAIN_TEST_RATIOS = {"train": 0.95, "test": 0.05}
TREE_SEARCH_SPACE = {
    "criterion": ["gini", "entropy"],
    "max_depth": [5, 6, 7, 8, 9, 10, 12, 15, 20, MAX_DEPTH],
    "min_split": range(2, 41),
    "min_leaf": range(1, 21),
}


def _load_model_dataset(
    spark: SparkSession, data_dir: str, split_ratios: Mapping[str, float] = TRAIN_TEST
) -> DataFrame:
    accounts = filter_complete_features(labelled(read_accounts(spark, data_dir)))
    return materialize(
        with_split(
            accounts.select(KEY, "churn", "churned", *FEATURES), KEY, split_ratios
        )
    )


def fit_churn_tree(accounts: DataFrame, tree: TreeClassifier) -> LabelledClassifier:
    """Fit a decision tree on labelled accounts with complete features. The model predicts "Yes" or "No"."""
    return LabelledClassifier(
        TrainingSet.build(accounts, KEY, FEATURES, "churned").fit(tree), CLASSES
    )


def churn_tree_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a deep tree and log a run with its train and test metrics, confusion matrix and feature importances."""
    workspace = Workspace(spark, "churn_tree", output_dir)
    accounts = _load_model_dataset(spark, data_dir, TRAIN_TEST_RATIOS)
    tree = TreeClassifier(max_depth=MAX_DEPTH, min_split=20, min_leaf=5)
    source_path = table_path(data_dir, "churn_accounts")
    with ExperimentTracker(spark, workspace.folder).start(
        "churn_tree", source_table=source_path, **vars(tree)
    ) as run:
        model = fit_churn_tree(filter_splits(accounts, "train"), tree)
        scored = model.transform(accounts).select(
            KEY, SPLIT_COL, "churn", F.col("leaf").cast("bigint"), "prediction"
        )
        scored = materialize(scored)
        for row in classification_metrics(
            scored, has_churned(), F.col("prediction") == "Yes", [SPLIT_COL]
        ).collect():
            for name in ("accuracy", "precision", "recall", "f1"):
                run.metrics[f"{row[SPLIT_COL]}_{name}"] = row[name]
        matrix = confusion_matrix(
            filter_splits(scored, "test"), "churn", "prediction", CLASSES
        )
        run.metrics.update(
            {
                f"test_{actual}_as_{predicted}": count
                for actual, predicted, count in matrix.collect()
            }
        )
        run.metrics.update(
            {
                f"importance_{name}": importance
                for name, importance in model.model.importances().items()
            }
        )
        run.save_model(model)
    return scored


def churn_tree_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_trials: int = 10,
    num_folds: int = 5,
) -> DataFrame:
    """Cross-validate sampled tree hyperparameters on four metrics, then refit and save the best model by F1."""
    train_df = filter_splits(
        _load_model_dataset(spark, data_dir, TRAIN_TEST_RATIOS), "train"
    )
    training_set = TrainingSet.build(train_df, KEY, FEATURES, "churned")
    with ExperimentTracker.of_job(spark, "churn_tree_search", output_dir).start(
        "churn_tree_search", folds=num_folds
    ) as run:
        search = tune(
            training_set,
            TreeClassifier,
            sample_params(TREE_SEARCH_SPACE, num_trials),
            training_set.folds(num_folds),
            MAXIMIZE_F1,
        )
        run.add_search(search)
        run.save_model(LabelledClassifier(search.model, CLASSES))
    params_schema = "trial int, criterion string, max_depth int, min_split int, min_leaf int, train_rows bigint"
    metrics_schema = "cv_accuracy double, cv_precision double, cv_recall double, cv_f1 double, is_best boolean"
    summary = search.summary(spark, f"{params_schema}, {metrics_schema}")
    return summary.withColumn(
        "train_rows", F.lit(training_set.row_count).cast("bigint")
    )


def churn_class_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a shallow tree, save it with its class labels and return each account's class probabilities."""
    accounts = _load_model_dataset(spark, data_dir)
    path = Workspace(spark, "churn_probabilities", output_dir).path("model")
    save_model(
        spark,
        fit_churn_tree(filter_splits(accounts, "train"), TreeClassifier(max_depth=3)),
        path,
    )
    return (
        load_model(spark, path)
        .transform(accounts)
        .select(KEY, SPLIT_COL, "prob_no", "prob_yes", "prediction")
    )


def churn_tree_segments(
    spark: SparkSession, data_dir: str, max_depth: int = 3
) -> DataFrame:
    """Segment customers with a shallow tree and return each leaf's decision rule, size and churn count."""
    accounts = _load_model_dataset(spark, data_dir)
    model = fit_churn_tree(accounts, TreeClassifier(max_depth))
    leaf_stats = model.transform(accounts).groupBy("leaf", "prediction")
    leaf_stats = leaf_stats.agg(
        F.count("*").alias("accounts"), F.sum("churned").alias("churned")
    )
    rules = model.model.fitted.leaf_rules(
        spark, ["senior", "tenure", "monthly", "total"]
    )
    return rules.join(leaf_stats, "leaf").select(
        *rules.columns, "accounts", "churned", "prediction"
    )


def churn_auto_classification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Run AutoML on raw features from a feature table and score all labelled accounts with the best classifier."""
    workspace = Workspace(spark, "churn_auto", output_dir)
    accounts = read_accounts(spark, data_dir)
    table = FeatureTable.create(
        accounts.drop("churn", "observed_at"), workspace.path("features"), [KEY]
    )
    lookups = [FeatureLookup(table.path)]
    labels = with_split(
        labelled(accounts).select(KEY, "churn", "churned"), KEY, TRAIN_VAL_TEST_RATIOS
    )
    dataset = materialize(assemble_features(labels, lookups))
    feature_cols = [name for name in dataset.columns if name not in labels.columns]
    with ExperimentTracker(spark, workspace.folder).start("churn_auto") as run:
        train_df = filter_splits(dataset, "train")
        val_df = filter_splits(dataset, "validate")
        search = auto_classify(
            train_df, val_df, KEY, feature_cols, "churned", time_limit=time_limit
        )
        workspace.store(
            "trials",
            search.ranking(spark).withColumn("family", F.col("params")["family"]),
        )
        model = LabelledClassifier(search.model, CLASSES)
        run.add_search(search)
        run.save_model(LookupModel(lookups, model))
    family_col = F.lit(search.model.family).alias("family")
    return model.transform(dataset).select(
        KEY, SPLIT_COL, "churn", "probability", "prediction", family_col
    )
