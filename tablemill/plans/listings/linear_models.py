"""Baselines and linear models of the nightly price."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.ml.design import features_by_type
from tablemill.ml.linear import FormulaModel, LinearModel, fit_least_squares
from tablemill.ml.metrics import regression_metrics
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.tracking import ExperimentTracker, metric, param
from tablemill.operators.quantiles import group_quantiles
from tablemill.operators.reshaping import union_all
from tablemill.operators.splitting import SPLIT_COL, filter_splits
from tablemill.plans.listings.columns import FEATURES, KEY, NUMERIC_COLS, PRICE_COL
from tablemill.plans.listings.evaluation import (
    compute_price_metrics,
    score_known_categories,
)
from tablemill.plans.listings.preparation import load_model_dataset
from tablemill.sources.files import create_local_dataframe
from tablemill.sources.versioned import VersionedTable
from tablemill.workspace import Workspace, run_in_parallel

BASIC_FEATURES = (
    "bedrooms",
    "bathrooms",
    "bathrooms_na",
    "minimum_nights",
    "number_of_reviews",
)
SIZE_BY_ROOM_TYPE_FORMULA = (
    "price ~ bedrooms + bathrooms + room_type + room_type:accommodates"
)


def price_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test metrics for baselines that always predict the training mean or median price."""
    listings = load_model_dataset(spark, data_dir)
    train_df = filter_splits(listings, "train")
    test_df = filter_splits(listings, "test")
    baselines = {
        "mean": train_df.agg(F.avg(PRICE_COL)).first()[0],
        "median": group_quantiles(
            train_df, [], PRICE_COL, {"median": 0.5}, midpoint=True
        ).first()[0],
    }

    def evaluate_baseline(strategy: str) -> DataFrame:
        prediction = F.lit(baselines[strategy]).cast("double")
        metrics = regression_metrics(test_df, PRICE_COL, prediction).withColumnRenamed(
            "rows", "test_rows"
        )
        return metrics.select(
            F.lit(strategy).alias("strategy"), prediction.alias("prediction"), "*"
        )

    return union_all(map(evaluate_baseline, baselines))


def _coefficient_table(
    spark: SparkSession, model: LinearModel, metrics: dict, *metric_names: str
) -> DataFrame:
    rows = [
        (term, value, *(metrics[name] for name in metric_names))
        for term, value in model.coefficients().items()
    ]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(
            [
                "term string, coefficient double",
                *(f"{name} double" for name in metric_names),
            ]
        ),
    )


def price_linear_coefficients(
    spark: SparkSession, data_dir: str, features: Sequence[str] = BASIC_FEATURES
) -> DataFrame:
    """Fit a linear model on ``features`` and return its coefficients (marginal effects on price) and test metrics."""
    listings = load_model_dataset(spark, data_dir)
    model = fit_least_squares(filter_splits(listings, "train"), features, PRICE_COL)
    return _coefficient_table(
        spark,
        model,
        compute_price_metrics(model.transform(listings)),
        "test_rmse",
        "test_r2",
    )


def price_ridge_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    penalty: float = 0.9,
) -> DataFrame:
    """Fit a ridge model on the unscaled numeric columns and return its coefficients and test MSE.

    The model and its test metrics are saved as a tracked run.
    """
    listings = load_model_dataset(spark, data_dir, {"train": 0.75, "test": 0.25})
    with ExperimentTracker.of_job(spark, "price_ridge", output_dir).start(
        "price_ridge", penalty=penalty
    ) as run:
        model = fit_least_squares(
            filter_splits(listings, "train"), NUMERIC_COLS, PRICE_COL, ridge=penalty
        )
        run.metrics.update(compute_price_metrics(model.transform(listings)))
        run.save_model(model)
    return _coefficient_table(spark, model, run.metrics, "test_mse")


def price_linear_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a linear model on all features, one-hot encoding categoricals, then reload it to score listings."""
    workspace = Workspace(spark, "price_linear", output_dir)
    listings = load_model_dataset(spark, data_dir)
    with ExperimentTracker(spark, workspace.folder).start("price_linear") as run:
        run.save_model(
            fit_least_squares(filter_splits(listings, "train"), FEATURES, PRICE_COL),
            workspace.path("model"),
        )
        scored = score_known_categories(load_model(spark, run.model_path), listings)
        run.metrics.update(compute_price_metrics(scored))
    return scored.select(KEY, SPLIT_COL, PRICE_COL, "prediction")


def price_log_regression(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress log price on all features to handle the long tail, and score on the original price scale."""
    listings = load_model_dataset(spark, data_dir)
    features = features_by_type(listings, PRICE_COL, exclude=[KEY, SPLIT_COL])
    model = fit_least_squares(
        filter_splits(listings, "train"), features, PRICE_COL, log_target=True
    )
    scored = score_known_categories(model, listings)
    Workspace(spark, "price_log_linear", output_dir).report(
        "test_errors", compute_price_metrics(scored)
    )
    return scored.select(
        KEY,
        SPLIT_COL,
        PRICE_COL,
        model.linear_sum().alias("log_prediction"),
        "prediction",
    )


def price_formula_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    formula: str = SIZE_BY_ROOM_TYPE_FORMULA,
) -> DataFrame:
    """Fit a linear model from an R-style formula, which may include interaction terms.

    The model is saved, reloaded and applied to the listings whose categorical values were seen during training.
    """
    listings = load_model_dataset(spark, data_dir)
    path = Workspace(spark, "price_formula", output_dir).path("model")
    save_model(
        spark,
        FormulaModel.fit(
            filter_splits(listings, "train").drop(KEY, SPLIT_COL), formula
        ),
        path,
    )
    return (
        load_model(spark, path)
        .transform(listings)
        .select(KEY, SPLIT_COL, PRICE_COL, "prediction")
    )


def _logged_metric_columns() -> list[Column]:
    test_rows = metric("test_rows").cast("bigint").alias("test_rows")
    return [test_rows, metric("test_rmse").alias("rmse"), metric("test_r2").alias("r2")]


def price_tracked_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train three linear models on the same split, log each as a run, and return their metrics from the runs table.

    The latest run's model is reloaded from its logged path, and its coefficients are reported.
    """
    workspace = Workspace(spark, "price_runs", output_dir)
    tracker = ExperimentTracker(spark, workspace.folder)
    listings = load_model_dataset(spark, data_dir)
    run_ids = []
    variants = [
        ("single_feature", ["bedrooms"], False),
        ("all_features", FEATURES, False),
        ("log_price", FEATURES, True),
    ]
    for name, features, log_target in variants:
        with tracker.start(
            name, features=",".join(features), log_target=log_target
        ) as run:
            model = fit_least_squares(
                filter_splits(listings, "train"),
                features,
                PRICE_COL,
                log_target=log_target,
            )
            run.metrics.update(
                compute_price_metrics(score_known_categories(model, listings))
            )
            run.save_model(model)
        run_ids.append(run.run_id)
    workspace.report("newest_model", tracker.load_newest_model().coefficients())
    return (
        tracker.read()
        .filter(F.col("run_id").isin(run_ids))
        .select("run_name", *_logged_metric_columns())
    )


def price_retrain_on_new_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write versioned train and test tables, add ``log_price`` in a new version, and train a model on each version.

    Each run logs its data path and version, and the results are read from the runs table by data version.
    """
    workspace = Workspace(spark, "price_versions", output_dir)
    tracker = ExperimentTracker(spark, workspace.folder)
    listings = load_model_dataset(spark, data_dir)

    def write_split_versions(split: str) -> VersionedTable:
        table = VersionedTable(spark, workspace.path(split))
        table.write(
            filter_splits(listings, split).drop(SPLIT_COL), schema_change="replace"
        )
        table.write(
            table.read().withColumn("log_price", F.log(PRICE_COL)),
            schema_change="merge",
        )
        return table

    train_table, test_table = run_in_parallel(
        spark, write_split_versions, ["train", "test"]
    )
    latest_version = train_table.version()
    base_version = train_table.version(latest_version.number - 1)
    for version, label, link in [
        (base_version, PRICE_COL, "identity"),
        (latest_version, "log_price", "log"),
    ]:
        added_cols = ",".join(
            name
            for name in version.schema.names
            if name not in base_version.schema.names
        )
        data_params = {
            "data_path": train_table.path,
            "data_version": version.number,
            "added_columns": added_cols,
        }
        with tracker.start(f"{label}_model", label=label, **data_params) as run:
            model = replace(
                fit_least_squares(train_table.read(version.number), FEATURES, label),
                link=link,
            )
            test_df = test_table.read(version.number).withColumn(
                SPLIT_COL, F.lit("test")
            )
            run.metrics.update(
                compute_price_metrics(score_known_categories(model, test_df))
            )
            run.save_model(model)

    runs = union_all(
        tracker.find(data_version=version.number)
        for version in (base_version, latest_version)
    )
    return runs.select(
        param("data_version").cast("int").alias("data_version"),
        param("label").alias("label"),
        param("added_columns").alias("added_columns"),
        *_logged_metric_columns(),
    )
