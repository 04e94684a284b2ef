"""Compare linear models with NumPy least squares and evaluate the other models on held-out listings."""

import json
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor

from tablemill.ml.persistence import load_model_notes
from tablemill.ml.tracking import ExperimentTracker
from tablemill.plans import listings
from tablemill.plans.listings import sql
from tablemill.plans.listings.columns import (
    FEATURES,
    MISSING_INDICATOR_COLS,
    NUMERIC_COLS,
    CATEGORICAL_COLS,
)
from tablemill.plans.listings.linear_models import BASIC_FEATURES
from tablemill.sources.versioned import VersionedTable
from tests.support import least_squares, roc_area


@pytest.fixture(scope="module")
def everything(duck):
    return duck(sql.MODEL_ROWS).to_pandas().set_index("listing_id").sort_index()


@pytest.fixture(scope="module")
def train(everything):
    return everything[everything.split == "train"]


@pytest.fixture(scope="module")
def known(everything, train):
    return everything[
        everything[CATEGORICAL_COLS]
        .isin({name: set(train[name]) for name in CATEGORICAL_COLS})
        .all(axis=1)
    ]


def _align_by_listing(result, expected):
    scored = result.toPandas().set_index("listing_id").sort_index()
    assert scored.split.equals(expected.split)
    return scored


def _expected_metrics(test, predictions):
    mse = ((test.price - predictions) ** 2).mean()
    return pytest.approx(
        [len(test), mse**0.5, 1 - mse / test.price.var(ddof=0)], rel=1e-7
    )


def _relative_absolute_error(scored):
    test = scored[scored.split == "test"]
    train_mean = scored[scored.split == "train"].price.mean()
    return (test.price - test.prediction).abs().mean() / (
        test.price - train_mean
    ).abs().mean()


def _get_parent_and_child_runs(spark, tracking_dir):
    runs = ExperimentTracker(spark, tracking_dir).read().collect()
    [parent_run] = [run for run in runs if run.parent_run_id is None]
    return parent_run, [run for run in runs if run.parent_run_id == parent_run.run_id]


def test_linear_coefficients(spark, data_dir, everything, train):
    result = (
        listings.price_linear_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    features = list(BASIC_FEATURES)
    test = everything[everything.split == "test"]
    expected = np.linalg.lstsq(train[features].assign(intercept=1.0), train.price)[0]
    assert result.coefficient[[*features, "intercept"]].tolist() == pytest.approx(
        expected, rel=1e-8
    )
    expected_metrics = _expected_metrics(
        test, least_squares(train, features, train.price, test)
    )
    assert [
        len(test),
        *result.test_rmse.unique(),
        *result.test_r2.unique(),
    ] == expected_metrics


def test_ridge_matches_closed_form_solution(spark, data_dir, duck, out):
    dataset = duck(sql.MODEL_ROWS.replace("< 0.8", "< 0.75")).to_pandas()
    train = dataset[dataset.split == "train"]
    test = dataset[dataset.split == "test"]
    centred = (train[NUMERIC_COLS] - train[NUMERIC_COLS].mean()).to_numpy()
    weights = np.linalg.solve(
        centred.T @ centred + 0.9 * np.eye(len(NUMERIC_COLS)), centred.T @ train.price
    )
    intercept = train.price.mean() - train[NUMERIC_COLS].mean() @ weights
    mse = ((test[NUMERIC_COLS] @ weights + intercept - test.price) ** 2).mean()

    result = (
        listings.price_ridge_regression(spark, data_dir, out)
        .toPandas()
        .set_index("term")
    )
    assert result.coefficient[["intercept", *NUMERIC_COLS]].tolist() == pytest.approx(
        [intercept, *weights], rel=1e-7
    )
    metadata = load_model_notes(
        spark, ExperimentTracker(spark, out).newest().model_path
    )
    assert [
        metadata["params"]["penalty"],
        metadata["metrics"]["test_mse"],
    ] == pytest.approx([0.9, mse])
    assert result.test_mse.unique() == pytest.approx([mse])


def test_one_hot_model(spark, data_dir, train, known):
    scored = _align_by_listing(listings.price_linear_one_hot(spark, data_dir), known)
    np.testing.assert_allclose(
        scored.prediction, least_squares(train, FEATURES, train.price, known), atol=1e-7
    )


def test_log_price_model(spark, data_dir, train, known):
    scored = _align_by_listing(listings.price_log_regression(spark, data_dir), known)
    np.testing.assert_allclose(
        scored.log_prediction,
        least_squares(train, FEATURES, np.log(train.price), known),
    )
    np.testing.assert_allclose(scored.prediction, np.exp(scored.log_prediction))


def test_formula_model_has_a_slope_per_room_type(spark, data_dir, everything):
    interactions = everything.room_type.str.get_dummies().mul(
        everything.accommodates, axis=0
    )
    dataset = everything.join(interactions)
    train = dataset[dataset.split == "train"]
    features = ["bedrooms", "bathrooms", "room_type", *interactions]
    scored = _align_by_listing(
        listings.price_formula_model(spark, data_dir), everything
    )
    np.testing.assert_allclose(
        scored.prediction, least_squares(train, features, train.price, dataset)
    )


def test_tracked_runs_and_data_versions(spark, data_dir, everything, train, known, out):
    test = known[known.split == "test"]
    full_test = everything[everything.split == "test"]
    single_feature_metrics = _expected_metrics(
        full_test, least_squares(train, ["bedrooms"], train.price, full_test)
    )
    all_features_metrics = _expected_metrics(
        test, least_squares(train, FEATURES, train.price, test)
    )
    log_price_metrics = _expected_metrics(
        test, np.exp(least_squares(train, FEATURES, np.log(train.price), test))
    )

    runs = {
        name: metrics
        for name, *metrics in listings.price_tracked_runs(spark, data_dir).collect()
    }
    assert runs == {
        "single_feature": single_feature_metrics,
        "all_features": all_features_metrics,
        "log_price": log_price_metrics,
    }
    versions = {
        row[:3]: list(row[3:])
        for row in listings.price_retrain_on_new_version(spark, data_dir, out).collect()
    }
    assert versions == {
        (0, "price", ""): all_features_metrics,
        (1, "log_price", "log_price"): log_price_metrics,
    }
    assert "log_price" not in VersionedTable(spark, f"{out}/test").read(0).columns


def test_tree_predicts_mean_price_per_leaf(spark, data_dir, known, out):
    scored = _align_by_listing(
        listings.price_tree_regression(spark, data_dir, out), known
    )
    leaf_means = scored[scored.split == "train"].groupby("prediction").price.mean()
    assert scored.prediction.nunique() == len(leaf_means) <= 32
    np.testing.assert_allclose(leaf_means.index, leaf_means)
    assert _relative_absolute_error(scored) <= 0.7
    assert len(json.loads(Path(out, "top_features.json").read_text())) == 5


def test_feature_importance(spark, data_dir, everything):
    result = (
        listings.price_feature_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
        .sort_values("place")
    )
    assert sorted(result.index) == sorted(FEATURES)
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == pytest.approx(1)
    )
    assert result.in_top_five[
        everything[NUMERIC_COLS].corrwith(everything.price).abs().idxmax()
    ]
    assert result.importance[MISSING_INDICATOR_COLS].sum() < 0.15


def test_boosted_trees(spark, data_dir, known):
    scored = _align_by_listing(
        listings.price_boosted_regression(spark, data_dir), known
    )
    assert (scored.prediction > 0).all() and _relative_absolute_error(scored) <= 0.6


def test_grid_search(spark, data_dir, train):
    result = listings.price_forest_grid_search(spark, data_dir).toPandas()
    [best_trial] = result[result.is_best].itertuples()
    assert (
        len(result) == 4
        and best_trial.max_depth == 5
        and best_trial.cv_rmse == result.cv_rmse.min()
    )
    assert (result.cv_rmse / train.price.std()).between(0.3, 0.9).all()
    assert result.test_rmse.notna().equals(result.is_best)


def test_budget_search(spark, data_dir, out):
    scored = listings.price_forest_budget_search(spark, data_dir, out).toPandas()
    trials = spark.read.parquet(f"{out}/trials").orderBy("score").collect()
    assert len(trials) == 4 and set(scored.split) == {"train", "validate", "test"}
    assert {
        name: str(*scored[name].unique()) for name in ("max_depth", "num_trees")
    } == trials[0].params
    assert _relative_absolute_error(scored) <= 0.8
    assert (
        load_model_notes(spark, _get_parent_and_child_runs(spark, out)[0].model_path)[
            "metrics"
        ]["test_rmse"]
        > 0
    )


def test_parallel_trials(spark, data_dir, out):
    result = listings.price_parallel_trials(spark, data_dir, out).toPandas()
    assert (
        result.trial.tolist() == list(range(1, 9))
        and result.cv_r2.between(0.1, 0.9).all()
    )
    assert (
        result[result.is_best].cv_r2.tolist() == [result.cv_r2.max()]
        and result.cv_r2.max() > 0.3
    )
    assert result.test_r2.notna().equals(result.is_best)
    first_trial, second_trial, *_ = trials = sorted(
        _get_parent_and_child_runs(spark, out)[1], key=lambda run: run.start_time
    )
    assert second_trial.start_time < first_trial.end_time
    assert {run.params["max_features"] for run in trials} == {"all", "sqrt", "log2"}


def test_parallel_trials_accept_custom_estimator(spark, data_dir):
    def build_baseline_tree(max_depth, max_features):
        return DecisionTreeRegressor(maxDepth=0)

    assert (
        listings.price_parallel_trials(
            spark, data_dir, trials=2, learner=build_baseline_tree
        )
        .toPandas()
        .cv_r2
        <= 0
    ).all()


def test_auto_regression(spark, data_dir, everything, out):
    scored = _align_by_listing(
        listings.price_auto_regression(spark, data_dir, out), everything
    )
    trials = spark.read.parquet(f"{out}/trials").toPandas().sort_values("place")
    assert (
        set(trials.family) == {"linear", "tree", "forest", "boosted"}
        and trials.score.is_monotonic_increasing
    )
    assert set(trials.status) == {"FINISHED"} and set(scored.family) == {
        trials.family.iloc[0]
    }
    assert (
        np.isfinite(scored.prediction).all()
        and _relative_absolute_error(scored) <= 0.65
    )


def test_lookup_scoring(spark, data_dir, everything):
    scored = _align_by_listing(
        listings.listing_lookup_scoring(spark, data_dir), everything
    )
    for prediction_col in ("prediction_1", "prediction_2"):
        assert (
            _relative_absolute_error(scored.assign(prediction=scored[prediction_col]))
            <= 0.8
        )


def test_price_class_search(spark, data_dir, known, out):
    scored = _align_by_listing(
        listings.price_class_forest_search(spark, data_dir, out), known
    )
    assert (scored.price_class == (known.price >= 150)).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    test, (parent_run, trials) = scored[
        scored.split == "test"
    ], _get_parent_and_child_runs(spark, out)
    assert roc_area(test.price_class, test.probability) >= 0.88
    best_trial = max(trials, key=lambda run: run.metrics["roc_area"])
    assert len(trials) == 9 and parent_run.model_path
    assert {
        name: str(*scored[name].unique()) for name in ("max_depth", "num_trees")
    } == best_trial.params


def test_superhost_search(spark, data_dir, known, out):
    scored = _align_by_listing(
        listings.superhost_logistic_search(spark, data_dir, out), known
    )
    assert (scored.label == (known.host_is_superhost == "t")).all()
    assert (scored.prediction == (scored.probability > 0.5)).all()
    test, (parent_run, trials) = scored[
        scored.split == "test"
    ], _get_parent_and_child_runs(spark, out)
    assert parent_run.metrics["test_roc_area"] == pytest.approx(
        roc_area(test.label, test.probability)
    )
    assert parent_run.metrics["test_roc_area"] >= 0.82 and len(trials) == 6
    assert parent_run.metrics["test_always_no_accuracy"] == pytest.approx(
        1 - test.label.mean()
    )


def test_tuning_fits_preprocessing_within_each_fold(spark, data_dir, duck, out):
    dataset = (
        duck(sql.LISTINGS_WITH_FOLDS)
        .to_pandas()
        .fillna(dict.fromkeys(CATEGORICAL_COLS, "\0null"))
    )
    result = listings.price_leak_free_tuning(spark, data_dir, out).toPandas()
    assert len(result) == 12
    for fold, fold_results in result.groupby("fold"):
        fold_train, holdout = (
            dataset[dataset.fold != fold],
            dataset[dataset.fold == fold],
        )
        scored = holdout[
            holdout[CATEGORICAL_COLS]
            .isin({name: set(fold_train[name]) for name in CATEGORICAL_COLS})
            .all(axis=1)
        ]
        train_stats = (
            fold_train.review_scores_rating.mean(),
            fold_train[CATEGORICAL_COLS].nunique().sum(),
        )
        expected = [*train_stats, len(holdout) - len(scored), len(scored)]
        np.testing.assert_allclose(
            fold_results[["rating_fill", "categories", "skipped_rows", "scored_rows"]],
            [expected] * 4,
        )
        assert (fold_results.rmse / scored.price.std()).between(0.3, 0.95).all()
    by_params = result.groupby(["max_depth", "num_trees"])
    assert (
        result.is_best.sum() == 3
        and by_params.is_best.all()[by_params.rmse.mean().idxmin()]
    )
    assert ExperimentTracker(spark, out).load_newest_model().stages[0].stages[0].values[
        "beds"
    ] == pytest.approx(dataset.beds.mean())


def test_leaderboard_uses_full_trial_budget(spark, data_dir, everything):
    leaderboard = (
        listings.price_auto_leaderboard(spark, data_dir).toPandas().sort_values("place")
    )
    assert (
        sorted(leaderboard.trial) == leaderboard.place.tolist() == list(range(1, 11))
        and leaderboard.mae.is_monotonic_increasing
    )
    assert (
        leaderboard.family.nunique() == 4
        and not leaderboard.duplicated(["family", "settings"]).any()
    )
    assert leaderboard.test_score.count() == 1 and not leaderboard.drop(
        columns="test_score"
    ).isna().any(axis=None)
    assert (
        0.25
        <= leaderboard.test_score.iloc[0]
        / (everything.price - everything.price.mean()).abs().mean()
        <= 0.65
    )
