"""Tests for tree learners on binned data. The row threshold is lowered so small synthetic datasets are binned."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor

from tablemill.ml.ensembles import TreeGrower, TreeEnsemble
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.search import MAXIMIZE_ROC_AUC, build_param_grid, tune
from tablemill.ml.training import TrainingSet
from tablemill.ml.trees import TreeClassifier
from tests.support import roc_area

FEATURES = ["x", "z", "constant", "kind"]


@pytest.fixture(scope="module")
def df(spark):
    rng, num_rows = np.random.default_rng(0), 3_000
    pdf = pd.DataFrame(
        {
            "key": range(num_rows),
            "x": rng.normal(size=num_rows),
            "z": rng.integers(0, 9, num_rows),
        }
    )
    pdf = pdf.assign(kind=rng.choice(list("abcde"), num_rows), constant=0.1)
    pdf["y"] = (
        3 * pdf.x - pdf.z + 6 * pdf.kind.isin(["a", "d"]) + rng.normal(0, 2, num_rows)
    )
    return spark.createDataFrame(pdf.assign(high=(pdf.y > pdf.y.median()).astype(int)))


@pytest.fixture
def start_binning(monkeypatch):
    return lambda: monkeypatch.setattr("tablemill.ml.training.MIN_BINNED_ROWS", 0)


@pytest.fixture
def levels_grown(monkeypatch):
    """Record the number of trees grown in each pass over the data."""
    tree_counts = []
    original_add_level = TreeGrower.add_level

    def spy_add_level(self, blocks, trees, depth):
        tree_counts.append(len(trees))
        return original_add_level(self, blocks, trees, depth)

    monkeypatch.setattr(TreeGrower, "add_level", spy_add_level)
    return tree_counts


def _collect_predictions(model, df):
    return model.transform(df).toPandas().sort_values("key", ignore_index=True)


def _make_forest_classifier(depth, trees):
    return RandomForestClassifier(maxDepth=depth, numTrees=trees, seed=1)


def test_binned_forest_classifier_is_comparable_to_mllib_after_save_and_load(
    spark, df, start_binning, out
):
    training_set = TrainingSet.build(df.where("key < 2000"), "key", FEATURES, "high")
    test_df = df.where("key >= 2000")
    mllib_model = training_set.fit(_make_forest_classifier(5, 60))
    start_binning()
    save_model(spark, training_set.fit(_make_forest_classifier(5, 60)), out)
    binned_model = load_model(spark, out)
    assert isinstance(binned_model.fitted, TreeEnsemble)
    binned_preds = _collect_predictions(binned_model, test_df)
    mllib_preds = _collect_predictions(mllib_model, test_df)
    assert roc_area(binned_preds.high, binned_preds.probability) == pytest.approx(
        roc_area(binned_preds.high, mllib_preds.probability), abs=0.01
    )
    assert (binned_preds.probability - mllib_preds.probability).abs().mean() < 0.04
    assert (binned_preds.prediction == (binned_preds.probability > 0.5)).all()
    assert binned_model.importances() == pytest.approx(
        mllib_model.importances(), abs=0.05
    )


def test_grid_search_trains_only_largest_forest_per_fold(
    df, start_binning, levels_grown
):
    start_binning()
    training_set = TrainingSet.build(df, "key", FEATURES, "high")
    param_grid = build_param_grid({"depth": [1, 3], "trees": [2, 5]})
    best = tune(
        training_set,
        _make_forest_classifier,
        param_grid,
        training_set.folds(2),
        MAXIMIZE_ROC_AUC,
    ).best
    assert best.params["depth"] == 3 and best.metrics["roc_area"] > 0.85
    assert sum(levels_grown) == 2 * 3 * 5 + 3 * best.params["trees"]


def test_forest_is_independent_of_previous_fits_and_partitioning(
    df, start_binning, monkeypatch
):
    start_binning()
    baseline_model = TrainingSet.build(df, "key", FEATURES, "high").fit(
        _make_forest_classifier(2, 3)
    )
    monkeypatch.setattr("tablemill.ml.training.MIN_ROWS_PER_TASK", 1_000)
    monkeypatch.setattr("tablemill.ml.ensembles.BLOCK_ROWS", 100)
    monkeypatch.setattr("tablemill.ml.ensembles._COLLECTED_BYTES", 0)
    training_set = TrainingSet.build(df, "key", FEATURES, "high")
    training_set.fit(_make_forest_classifier(3, 2))
    refit_model = training_set.fit(_make_forest_classifier(2, 3))
    np.testing.assert_array_equal(
        _collect_predictions(refit_model, df).probability,
        _collect_predictions(baseline_model, df).probability,
    )


def test_multiclass_and_unsupported_params_fall_back_to_mllib(df, start_binning):
    start_binning()
    for label, forest in [
        ("z", _make_forest_classifier(1, 2)),
        ("high", _make_forest_classifier(1, 2).setImpurity("entropy")),
    ]:
        model = TrainingSet.build(df, "key", ["x"], label).fit(forest)
        assert isinstance(model.fitted, RandomForestClassificationModel)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_histogram_based_tree_matches_row_based_tree(
    df, start_binning, monkeypatch, criterion
):
    training_set = TrainingSet.build(df, "key", ["x", "z", "constant"], "high")
    classifier = TreeClassifier(8, criterion, min_split=30, min_leaf=7)
    row_based_tree = training_set.fit(classifier).fitted
    start_binning()
    monkeypatch.delattr(TreeClassifier, "fit")
    assert (
        training_set.fit(classifier).fitted == row_based_tree
        and len(row_based_tree.left) > 50
    )


@pytest.mark.parametrize("tried", ["all", "log2"])
def test_binned_forest_regressor_is_comparable_to_mllib(df, start_binning, tried):
    training_set = TrainingSet.build(df.where("key < 2000"), "key", FEATURES, "y")
    test_df = df.where("key >= 2000")
    forest = RandomForestRegressor(
        maxDepth=6,
        numTrees=60,
        featureSubsetStrategy=tried,
        minInstancesPerNode=5,
        seed=1,
    )
    mllib_model = training_set.fit(forest)
    start_binning()
    binned_model = training_set.fit(forest)
    assert isinstance(binned_model.fitted, TreeEnsemble)
    binned_mse, mllib_mse = (
        _collect_predictions(model, test_df).eval("(prediction - y) ** 2").mean()
        for model in (binned_model, mllib_model)
    )
    assert binned_mse == pytest.approx(mllib_mse, rel=0.05)


def test_binned_boosting_matches_mllib(df, start_binning, monkeypatch):
    training_set = TrainingSet.build(df, "key", FEATURES, "y")
    booster = GBTRegressor(maxIter=10, maxDepth=3, stepSize=0.1, minInstancesPerNode=20)
    mllib_model = training_set.fit(booster)
    start_binning()
    monkeypatch.setattr("tablemill.ml.boosting._TREES_PER_CHECKPOINT", 8)
    binned_model = training_set.fit(booster)
    assert isinstance(binned_model.fitted, TreeEnsemble)
    np.testing.assert_allclose(
        _collect_predictions(binned_model, df).prediction,
        _collect_predictions(mllib_model, df).prediction,
        atol=1e-9,
    )
