"""Decision tree and gradient-boosted tree models for the nightly price."""

from __future__ import annotations

from itertools import islice

from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import DataFrame, SparkSession

from tablemill.functions.hashing import SEED
from tablemill.ml.training import TrainingSet
from tablemill.operators.splitting import SPLIT_COL, filter_splits
from tablemill.plans.listings.columns import FEATURES, KEY, PRICE_COL
from tablemill.plans.listings.evaluation import (
    compute_price_metrics,
    score_known_categories,
)
from tablemill.plans.listings.preparation import load_model_dataset
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import Workspace

NUM_TOP_FEATURES = 5


def price_tree_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_depth: int = 5,
) -> DataFrame:
    """Fit a decision tree regressor, score all listings and report test metrics and top features."""
    listings = load_model_dataset(spark, data_dir)
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, FEATURES, PRICE_COL
    )
    model = training_set.fit(DecisionTreeRegressor(maxDepth=max_depth, seed=SEED))
    scored = score_known_categories(model, listings)
    workspace = Workspace(spark, "price_tree", output_dir)
    workspace.report("test_errors", compute_price_metrics(scored))
    workspace.report(
        "top_features", dict(islice(model.importances().items(), NUM_TOP_FEATURES))
    )
    return scored.select(KEY, SPLIT_COL, PRICE_COL, "prediction")


def price_feature_importance(
    spark: SparkSession, data_dir: str, max_depth: int = 5
) -> DataFrame:
    """Rank features by importance (share of squared error reduction) in a decision tree fitted on all listings."""
    training_set = TrainingSet.build(
        load_model_dataset(spark, data_dir), KEY, FEATURES, PRICE_COL
    )
    importances = training_set.fit(
        DecisionTreeRegressor(maxDepth=max_depth, seed=SEED)
    ).importances()
    rows = [
        (*item, rank, rank <= NUM_TOP_FEATURES)
        for rank, item in enumerate(importances.items(), 1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, importance double, place int, in_top_five boolean"
    )


def price_boosted_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_trees: int = 100,
    max_depth: int = 4,
    learning_rate: float = 0.1,
) -> DataFrame:
    """Fit gradient-boosted trees on log price, predict on the original scale and report test metrics."""
    listings = load_model_dataset(spark, data_dir)
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, FEATURES, PRICE_COL
    ).with_log_target()
    model = training_set.fit(
        GBTRegressor(
            maxIter=num_trees, maxDepth=max_depth, stepSize=learning_rate, seed=SEED
        )
    )
    scored = score_known_categories(model, listings)
    Workspace(spark, "price_boosted", output_dir).report(
        "test_errors", compute_price_metrics(scored)
    )
    return scored.select(KEY, SPLIT_COL, PRICE_COL, "prediction")
