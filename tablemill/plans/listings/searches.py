"""Hyperparameter tuning and model selection for listings. The test set is never used for selection."""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Any

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.transforms import Chain, Imputer, NullAsCategory
from tablemill.functions.hashing import SEED, assign_fold, assign_split
from tablemill.ml.auto import TIME_LIMIT_SECONDS, auto_regress
from tablemill.ml.design import features_by_type
from tablemill.ml.metrics import (
    classification_metrics,
    metrics_to_dict,
    ranking_metrics,
)
from tablemill.ml.persistence import load_model
from tablemill.ml.search import (
    MAXIMIZE_ACCURACY,
    MAXIMIZE_R2,
    MAXIMIZE_ROC_AUC,
    MINIMIZE_RMSE,
    PARALLEL_TRIALS,
    SearchResult,
    build_param_grid,
    rank_trials,
    sample_params,
    tune,
    tune_with_preprocessing,
)
from tablemill.ml.tracking import ExperimentTracker
from tablemill.ml.training import TrainingSet
from tablemill.operators.cleaning import coerce_types
from tablemill.operators.splitting import SPLIT_COL, filter_splits
from tablemill.plans.listings.columns import (
    FEATURES,
    KEY,
    NUMERIC_COLS,
    PRICE_COL,
    CATEGORICAL_COLS,
)
from tablemill.plans.listings.evaluation import (
    compute_price_metrics,
    score_known_categories,
)
from tablemill.plans.listings.preparation import (
    load_model_dataset,
    priced,
    read_raw_listings,
    filter_short_stays,
)
from tablemill.sources.files import create_local_dataframe
from tablemill.workspace import Workspace, materialize, ensure_min_partitions

NUM_FOLDS = 3
TRAIN_VAL_TEST_RATIOS = {"train": 0.6, "validate": 0.2, "test": 0.2}


def price_forest(
    max_depth: int, num_trees: int = 20, max_features: str = "onethird"
) -> RandomForestRegressor:
    """Build a random forest regressor with the usual minimum of five rows per leaf to avoid isolating price outliers."""
    return RandomForestRegressor(
        maxDepth=max_depth,
        numTrees=num_trees,
        featureSubsetStrategy=max_features,
        minInstancesPerNode=5,
        seed=SEED,
    )


def _build_forest_classifier(max_depth: int, num_trees: int) -> RandomForestClassifier:
    return RandomForestClassifier(maxDepth=max_depth, numTrees=num_trees, seed=SEED)


def _build_elastic_net(penalty: float, l1_ratio: float) -> LogisticRegression:
    return LogisticRegression(regParam=penalty, elasticNetParam=l1_ratio)


def _with_best_params(scored: DataFrame, search: SearchResult) -> DataFrame:
    return scored.withColumns(
        {name: F.lit(value) for name, value in search.best.params.items()}
    )


def price_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest price model by cross-validated grid search, refit the best model and report its test RMSE."""
    listings = load_model_dataset(spark, data_dir)
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, FEATURES, PRICE_COL
    )
    param_grid = build_param_grid({"max_depth": [2, 5], "num_trees": [5, 10]})
    search = tune(
        training_set,
        price_forest,
        param_grid,
        training_set.folds(NUM_FOLDS),
        MINIMIZE_RMSE,
    )
    schema = "max_depth int, num_trees int, cv_rmse double, is_best boolean, test_rmse double"
    return search.summary(
        spark, schema, **compute_price_metrics(search.model.transform(listings))
    )


def price_forest_budget_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Tune a random forest by random search on a validation split and score all listings.

    The best model is refitted on the combined train and validation splits before scoring.
    """
    workspace = Workspace(spark, "price_budget_search", output_dir)
    listings = load_model_dataset(spark, data_dir, TRAIN_VAL_TEST_RATIOS)
    training_set = TrainingSet.build(
        filter_splits(listings, "train", "validate"), KEY, FEATURES, PRICE_COL
    )
    param_samples = sample_params(
        {"max_depth": range(2, 6), "num_trees": range(10, 101)}, trials, seed
    )
    with ExperimentTracker(spark, workspace.folder).start(
        "price_forest", seed=seed
    ) as run:
        is_validation = assign_split("key", TRAIN_VAL_TEST_RATIOS) == "validate"
        search = tune(
            training_set, price_forest, param_samples, [is_validation], MINIMIZE_RMSE
        )
        workspace.store("trials", search.ranking(spark))
        scored = score_known_categories(search.model, listings)
        run.add_search(search)
        run.metrics.update(compute_price_metrics(scored))
        run.save_model(search.model)
    return _with_best_params(
        scored.select(KEY, SPLIT_COL, PRICE_COL, "prediction"), search
    )


def price_parallel_trials(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 8,
    parallelism: int = PARALLEL_TRIALS,
    learner: Callable[..., Any] = price_forest,
) -> DataFrame:
    """Cross-validate sampled hyperparameters in parallel so that small training jobs do not underutilise the cluster.

    ``learner`` is an estimator factory that accepts ``max_depth`` and ``max_features``.
    """
    listings = load_model_dataset(spark, data_dir)
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, FEATURES, PRICE_COL
    )
    param_samples = sample_params(
        {"max_depth": range(2, 11), "max_features": ["all", "sqrt", "log2"]}, trials
    )
    with ExperimentTracker.of_job(spark, "price_trials", output_dir).start(
        "price_trials"
    ) as run:
        search = tune(
            training_set,
            learner,
            param_samples,
            training_set.folds(NUM_FOLDS),
            MAXIMIZE_R2,
            parallelism,
        )
        run.add_search(search)
        run.metrics.update(compute_price_metrics(search.model.transform(listings)))
    schema = "trial int, max_depth int, max_features string, cv_r2 double, is_best boolean, test_r2 double"
    return search.summary(spark, schema, **run.metrics)


def price_auto_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_trials: int = 10,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> DataFrame:
    """Compare price model families on a 20% holdout of the training set and score all listings with the best model."""
    workspace = Workspace(spark, "price_auto", output_dir)
    listings = load_model_dataset(spark, data_dir)
    train_df = filter_splits(listings, "train")
    feature_cols = features_by_type(listings, PRICE_COL, exclude=[KEY, SPLIT_COL])
    is_validation = assign_split(KEY, seed=SEED + 1) == "test"
    with ExperimentTracker(spark, workspace.folder).start("price_auto") as run:
        fit_df = train_df.filter(~is_validation)
        validation_df = train_df.filter(is_validation)
        search = auto_regress(
            fit_df,
            validation_df,
            KEY,
            feature_cols,
            PRICE_COL,
            max_trials,
            time_limit,
            "rmse",
        )
        workspace.store(
            "trials",
            search.ranking(spark).withColumn("family", F.col("params")["family"]),
        )
        run.add_search(search)
        model = load_model(spark, run.save_model(search.model))
    return model.transform(listings).select(
        KEY, SPLIT_COL, PRICE_COL, "prediction", F.lit(model.family).alias("family")
    )


def price_auto_leaderboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    primary_metric: str = "mae",
    trials: int = 10,
    time_limit: float = math.inf,
) -> DataFrame:
    """Rank up to ``trials`` AutoML price models by r2, mse, rmse or mae and evaluate the best on the test set.

    MAE is the default because a few price outliers dominate the other three metrics.
    """
    listings = load_model_dataset(spark, data_dir, TRAIN_VAL_TEST_RATIOS)
    train_df, validation_df, test_df = (
        filter_splits(listings, name) for name in TRAIN_VAL_TEST_RATIOS
    )
    feature_cols = features_by_type(listings, PRICE_COL, exclude=[KEY, SPLIT_COL])
    with ExperimentTracker.of_job(spark, "price_leaderboard", output_dir).start(
        "price_auto", metric=primary_metric
    ) as run:
        search = auto_regress(
            train_df,
            validation_df,
            KEY,
            feature_cols,
            PRICE_COL,
            trials,
            time_limit,
            primary_metric,
        )
        run.add_search(search)
        if failed := [trial for trial in search.trials if trial.error]:
            raise RuntimeError(
                f"{len(failed)} trials failed, so the ranking is incomplete"
            ) from failed[0].error
        scored = load_model(spark, run.save_model(search.model)).transform(test_df)
        run.metrics.update(compute_price_metrics(scored))
    common_fields = {
        "primary_metric": primary_metric,
        "validation_rows": validation_df.count(),
    }
    rows = [
        {
            "trial": trial.number,
            "family": trial.params["family"],
            "place": rank,
            **common_fields,
            **trial.metrics,
        }
        | {
            "settings": ", ".join(
                f"{name}={value}"
                for name, value in trial.params.items()
                if name != "family"
            )
        }
        | {"test_score": run.metrics[f"test_{primary_metric}"] if rank == 1 else None}
        for rank, trial in enumerate(rank_trials(search.trials, search.goal), 1)
    ]
    metadata_schema = "trial int, family string, settings string, primary_metric string, validation_rows bigint"
    metrics_schema = (
        "mae double, mse double, rmse double, r2 double, place int, test_score double"
    )
    return create_local_dataframe(spark, rows, f"{metadata_schema}, {metrics_schema}")


def _prepare_raw_listings(train: DataFrame) -> tuple[Chain, TrainingSet]:
    means = {
        name: mean or 0.0
        for name, mean in Imputer.fit(train, NUMERIC_COLS, "mean").values.items()
    }
    preprocessor = Chain([Imputer(means), NullAsCategory(CATEGORICAL_COLS)])
    return preprocessor, TrainingSet.build(
        preprocessor.transform(train),
        KEY,
        [*CATEGORICAL_COLS, *NUMERIC_COLS],
        PRICE_COL,
    )


def price_leak_free_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate random forest price models on raw listings, fitting the imputer and encoder per fold to avoid leakage.

    Returns one row per fold and parameter combination. The best model and its preprocessing are refitted on all rows
    and saved.
    """
    listings = filter_short_stays(priced(read_raw_listings(spark, data_dir))).select(
        KEY, *CATEGORICAL_COLS, *NUMERIC_COLS, PRICE_COL
    )
    listings = coerce_types(listings, dict.fromkeys(NUMERIC_COLS, "double"))
    listings = materialize(listings.withColumn("fold", assign_fold(KEY, NUM_FOLDS)))
    param_grid = build_param_grid({"max_depth": [2, 5], "num_trees": [5, 10]})
    validation_filters = [F.col("fold") == i for i in range(NUM_FOLDS)]
    with ExperimentTracker.of_job(spark, "price_leak_free", output_dir).start(
        "price_forest"
    ) as run:
        search, folds = tune_with_preprocessing(
            listings,
            _prepare_raw_listings,
            PRICE_COL,
            price_forest,
            param_grid,
            validation_filters,
            MINIMIZE_RMSE,
        )
        run.add_search(search)
        run.save_model(search.model)

    rows = []
    for fold_index, fold in enumerate(folds):
        encoder = fold.training.encoder
        fill_values = fold.preparation.stages[0].values
        preprocessing_stats = fill_values["review_scores_rating"], sum(
            map(len, encoder.categories.values())
        )
        row_counts = fold.held_out.agg(
            F.count_if(~encoder.knows()), F.count_if(encoder.knows())
        ).first()
        for trial in search.trials:
            rmse = fold.metrics[trial.number]["rmse"]
            rows.append(
                (
                    fold_index,
                    *trial.params.values(),
                    *preprocessing_stats,
                    *row_counts,
                    rmse,
                    trial is search.best,
                )
            )
    metadata_schema = (
        "fold int, max_depth int, num_trees int, rating_fill double, categories bigint"
    )
    return create_local_dataframe(
        spark,
        rows,
        f"{metadata_schema}, skipped_rows bigint, scored_rows bigint, rmse double, is_best boolean",
    )


def price_class_forest_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    price_threshold: float = 150.0,
) -> DataFrame:
    """Classify listings as expensive or not using the random forest with the best cross-validated ROC AUC."""
    workspace = Workspace(spark, "price_class_search", output_dir)
    listings = load_model_dataset(spark, data_dir).withColumn(
        "price_class", (F.col(PRICE_COL) >= price_threshold).cast("int")
    )
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, FEATURES, "price_class"
    )
    # Schedule the slowest trials first so that faster ones can use the remaining idle cores.
    param_grid = build_param_grid({"max_depth": [10, 5, 2], "num_trees": [100, 20, 10]})
    with ExperimentTracker(spark, workspace.folder).start(
        "price_class_forest", expensive_from=price_threshold
    ) as run:
        search = tune(
            training_set,
            _build_forest_classifier,
            param_grid,
            training_set.folds(NUM_FOLDS),
            MAXIMIZE_ROC_AUC,
        )
        run.add_search(search)
        run.save_model(search.model)
    workspace.report("feature_importances", search.model.importances())
    scored = score_known_categories(
        search.model, ensure_min_partitions(listings)
    ).select(KEY, SPLIT_COL, "price_class", "probability", "prediction")
    return _with_best_params(scored, search)


def superhost_logistic_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict which hosts are superhosts with an elastic-net logistic regression tuned for accuracy.

    The run logs accuracy, the always-negative baseline accuracy, ROC AUC and PR AUC on the test set.
    """
    is_superhost = (F.col("host_is_superhost") == "t").cast("int")
    listings = (
        load_model_dataset(spark, data_dir)
        .withColumn("label", is_superhost)
        .drop("host_is_superhost")
    )
    feature_cols = features_by_type(listings, "label", exclude=[KEY, SPLIT_COL])
    training_set = TrainingSet.build(
        filter_splits(listings, "train"), KEY, feature_cols, "label", one_hot=True
    )
    param_grid = build_param_grid({"penalty": [0.1, 0.2], "l1_ratio": [0.0, 0.5, 1.0]})
    with ExperimentTracker.of_job(spark, "superhost_search", output_dir).start(
        "superhost_logistic"
    ) as run:
        search = tune(
            training_set,
            _build_elastic_net,
            param_grid,
            training_set.folds(NUM_FOLDS),
            MAXIMIZE_ACCURACY,
        )
        scored = score_known_categories(search.model, listings).select(
            KEY, SPLIT_COL, "label", "probability", "prediction"
        )
        scored = materialize(scored)
        test_df = filter_splits(scored, "test")
        is_positive = F.col("label") == 1
        test_metrics = classification_metrics(
            test_df, is_positive, F.col("prediction") == 1
        )
        test_metrics = test_metrics.withColumn(
            "always_no_accuracy", F.expr("try_divide(tn + fp, tp + fp + fn + tn)")
        )
        run.add_search(search)
        run.metrics.update(
            metrics_to_dict(
                test_metrics, "accuracy", "always_no_accuracy", prefix="test_"
            )
        )
        run.metrics.update(
            metrics_to_dict(
                ranking_metrics(test_df, is_positive, "probability"), prefix="test_"
            )
        )
    return _with_best_params(scored, search)
