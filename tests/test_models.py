"""Tests for estimators, metrics, hyperparameter search and scoring on small synthetic datasets."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import functions as F

from tablemill.features.transforms import Scaler
from tablemill.ml import metrics
from tablemill.ml.auto import AutoPreparation, auto_regress
from tablemill.ml.blocks import vector_moments
from tablemill.ml.design import FeatureEncoder
from tablemill.ml.grouped_linear import fit_linear_per_group
from tablemill.ml.linear import cross_val_predict, fit_least_squares
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.scoring import (
    LabelledClassifier,
    RuleModel,
    save_predictor,
    score_with_predictor,
)
from tablemill.ml.search import (
    MINIMIZE_RMSE,
    get_best_trial,
    run_trials,
    sample_params,
    tune,
)
from tablemill.ml.tracking import ExperimentTracker
from tablemill.ml.training import TrainingSet, num_training_partitions
from tablemill.ml.trees import TreeClassifier
from tablemill.operators.profiling import correlations
from tablemill.workspace import materialize
from tests.support import assert_rows, exact_least_squares, least_squares, plan, rows


@pytest.fixture(scope="module")
def sample():
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"key": range(300), "x": rng.normal(1e6, 1, 300), "z": rng.integers(0, 9, 300)}
    )
    pdf = pdf.assign(
        kind=rng.choice(["a", "b", "c", ""], 300), constant=0.1, twice=2 * pdf.z
    )
    pdf["y"] = (
        3 * (pdf.x - 1e6)
        - pdf.z
        + 10 * pdf.kind.isin(["a", "c"])
        + rng.normal(0, 1, 300)
    )
    return pdf.assign(high=(pdf.y > pdf.y.median()).astype(int))


@pytest.fixture(scope="module")
def df(spark, sample):
    return spark.createDataFrame(sample)


def test_vector_moments_merge_partitions_in_multiple_steps(df, sample):
    moments = vector_moments(
        df.repartition(40).select(F.array("x", "y", "constant").alias("v")), "v"
    )
    np.testing.assert_allclose(moments.scatter[:2, :2], sample[["x", "y"]].cov() * 299)
    assert moments.count == 300 and not moments.scatter[2].any()


@pytest.mark.parametrize("max_direct_features", [0, 100])
def test_least_squares_with_constant_and_collinear_features(
    df, sample, max_direct_features
):
    feature_cols = ["x", "z", "twice", "constant", "kind"]
    model = fit_least_squares(
        df, feature_cols, "y", max_direct_features=max_direct_features
    )
    predictions = model.transform(df).orderBy("key").toPandas().prediction
    np.testing.assert_allclose(
        predictions, least_squares(sample, feature_cols, sample.y, sample), atol=1e-4
    )
    assert model.weights["constant"] == 0
    assert (
        model.transform(df.withColumn("kind", F.lit("unseen"))).first().prediction
        is None
    )


def test_direct_and_iterative_solvers_agree_on_ridge(df):
    direct, iterative = (
        fit_least_squares(df, ["z", "kind"], "y", ridge=50, max_direct_features=n)
        for n in (9, 0)
    )
    assert direct.coefficients() == pytest.approx(iterative.coefficients(), abs=1e-4)


@pytest.mark.parametrize(("row", "ridge"), [(0, 0.0), (150, 0.0), (150, 0.9)])
def test_least_squares_is_numerically_stable_with_extreme_outlier(
    spark, sample, row, ridge
):
    pdf = sample.assign(w=sample.key % 7)
    feature_cols = ["z", "w", "x"]
    pdf.loc[row, ["z", "w"]] = 99_999_999
    model = fit_least_squares(
        spark.createDataFrame(pdf), feature_cols, "y", ridge=ridge
    )
    expected = exact_least_squares(pdf[feature_cols], pdf.y, ridge)
    np.testing.assert_allclose(list(model.coefficients().values()), expected, rtol=1e-6)


def test_iterative_solver_raises_when_not_converged(df, monkeypatch):
    monkeypatch.setattr("tablemill.ml.linear.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_least_squares(df, ["x", "z", "kind"], "y", max_direct_features=0)


def test_cross_val_predict_matches_across_solvers(df):
    folds_df = df.withColumn("fold", F.col("key") % 2)
    direct_df, iterative_df = (
        cross_val_predict(folds_df, ["z", "kind"], "y", "fold", 2, n).orderBy("key")
        for n in (9, 0)
    )
    np.testing.assert_allclose(
        direct_df.toPandas().prediction, iterative_df.toPandas().prediction, atol=1e-4
    )


def test_tree_supports_one_category_per_row(spark):
    train_df = spark.range(500).selectExpr(
        "id", "concat('v', id) AS kind", "'same' AS other", "id % 2 AS y"
    )
    model = TrainingSet.build(train_df, "id", ["kind", "other"], "y").fit(
        DecisionTreeRegressor(maxDepth=1)
    )
    assert model.transform(train_df).where("prediction = y").count() == 500
    assert model.transform(
        train_df.withColumn("kind", F.lit("unseen"))
    ).first().prediction in (0, 1)


def test_num_training_partitions_depends_only_on_row_count():
    assert [
        num_training_partitions(num_rows) for num_rows in (1, 25_000, 10**6, 10**9)
    ] == [1, 2, 32, 2000]


def test_large_tree_is_not_inlined_and_oversized_tree_is_rejected(df, monkeypatch):
    training_set = TrainingSet.build(df, "key", ["x", "z"], "high")
    model = training_set.fit(TreeClassifier(4))
    inlined_rows = rows(model.transform(df))
    monkeypatch.setattr("tablemill.ml.trees._INLINED_NODES", 0)
    assert_rows(model.transform(df), inlined_rows)
    assert str(model.fitted.threshold[0]) not in plan(model.transform(df))
    monkeypatch.setattr("tablemill.ml.trees.MAX_NODES", 5)
    with pytest.raises(ValueError, match="too large"):
        training_set.fit(TreeClassifier(4))


def test_fit_rejects_empty_input_and_too_many_categories(df):
    with pytest.raises(ValueError, match="no complete rows"):
        fit_least_squares(df.limit(0), ["x"], "y")
    with pytest.raises(ValueError, match="more than 3 categories"):
        FeatureEncoder.fit(df, ["kind"], limit=3)


def test_tree_treats_strings_as_unordered_categories(df):
    model = TrainingSet.build(df, "key", ["kind"], "y").fit(
        DecisionTreeRegressor(maxDepth=1)
    )
    predictions = dict(rows(model.transform(df).select("kind", "prediction")))
    assert predictions["a"] == predictions["c"] != predictions["b"] == predictions[""]


def test_seeded_forest_is_reproducible_after_repartition_and_reload(spark, df, out):
    def fit_forest(train_df):
        return TrainingSet.build(train_df, "key", ["x", "kind"], "y").fit(
            RandomForestRegressor(numTrees=3, seed=1)
        )

    save_model(spark, RuleModel("0"), out)
    save_model(spark, fit_forest(df.repartition(5)), out)
    assert_rows(
        load_model(spark, out).transform(df), rows(fit_forest(df).transform(df))
    )


def test_save_model_rejects_classes_not_marked_saveable(spark, out):
    @dataclass
    class UnsaveableModel:
        x: int

    with pytest.raises(TypeError, match="saveable"):
        save_model(spark, UnsaveableModel(1), out)


@pytest.mark.parametrize("criterion", ["gini", "entropy"])
def test_tree_respects_min_split_and_min_leaf(df, criterion):
    training_set = TrainingSet.build(df, "key", ["x", "z"], "high")
    model = training_set.fit(TreeClassifier(12, criterion, min_split=40, min_leaf=4))
    tree = model.fitted
    leaves = model.transform(df).toPandas().groupby("leaf")
    np.testing.assert_allclose(leaves.probability.first(), leaves.high.mean())
    node_sizes = np.zeros(len(tree.left))
    node_sizes[np.array(tree.left) < 0] = leaves.size()
    for node in reversed(np.flatnonzero(np.array(tree.left) >= 0)):
        node_sizes[node] = node_sizes[tree.left[node]] + node_sizes[tree.left[node] + 1]
        assert node_sizes[node] >= 40
    assert node_sizes.min() >= 4 and len(leaves) > 4


def test_tree_handles_single_class_and_rejects_excessive_depth(df):
    training_set = TrainingSet.build(df.where("high = 0"), "key", ["x"], "high")
    model = LabelledClassifier(
        training_set.fit(TreeClassifier(criterion="entropy")), ["Low", "Very high"]
    )
    assert set(
        rows(model.transform(df).select("prediction", "prob_low", "prob_very_high"))
    ) == {("Low", 1.0, 0.0)}
    with pytest.raises(ValueError, match="depth of 30"):
        training_set.fit(TreeClassifier(max_depth=50))


def test_multiclass_probabilities_sum_to_one(df):
    training_set = TrainingSet.build(
        df.withColumn("third", F.floor(F.col("z") / 3)),
        "key",
        ["z", "kind"],
        "third",
        True,
    )
    scored_pdf = (
        LabelledClassifier(
            training_set.fit(LogisticRegression(maxIter=15)), list("abc")
        )
        .transform(df)
        .toPandas()
    )
    np.testing.assert_allclose(
        scored_pdf[["prob_a", "prob_b", "prob_c"]].sum(axis=1), 1
    )
    assert (
        scored_pdf.prediction == (scored_pdf.z // 3).map(dict(enumerate("abc")))
    ).all()


def test_metrics_agree_with_mllib(df, as_if_large):
    scored_df = df.select(
        F.col("high").cast("double").alias("label"),
        (F.col("z") / -9).alias("prediction"),
    )
    metric_names = {
        "rmse": "rmse",
        "mae": "mae",
        "r2": "r2",
        "explained_variance": "var",
    }
    expected = {
        name: RegressionEvaluator(metricName=mllib_name).evaluate(scored_df)
        for name, mllib_name in metric_names.items()
    }
    assert metrics.metrics_to_dict(
        metrics.regression_metrics(scored_df, "label"), *metric_names
    ) == pytest.approx(expected)

    evaluator = BinaryClassificationEvaluator(rawPredictionCol="prediction", numBins=0)
    expected_aucs = [
        evaluator.setMetricName(name).evaluate(scored_df)
        for name in ("areaUnderROC", "areaUnderPR")
    ]
    assert_rows(
        metrics.ranking_metrics(scored_df, F.col("label") == 1, "prediction"),
        [(300, *expected_aucs)],
    )


def test_undefined_metrics_are_null(frame):
    df = frame(
        "g string, positive boolean, score int",
        [("one class", True, 1), ("no scores", True, None)],
    )
    expected = [("one class", 1, None, None), ("no scores", 0, None, None)]
    assert_rows(
        metrics.ranking_metrics(df, F.col("positive"), "score", ["g"]), expected
    )
    assert rows(
        metrics.regression_metrics(df, "score", F.lit(3)).select("rows", "mae", "r2")
    ) == [(1, 2.0, None)]


def test_sampled_params_are_reproducible_and_cover_search_space():
    search_space = {"depth": range(8), "kind": "ab"}
    param_sets = sample_params(search_space, 4, seed=1)
    assert (
        param_sets
        == sample_params(search_space, 4, seed=1)
        != sample_params(search_space, 4, seed=2)
    )
    assert sorted(params["depth"] // 2 for params in param_sets) == [0, 1, 2, 3]


def test_run_trials_continues_after_failure_and_respects_time_limit(spark):
    def objective(params):
        return {"rmse": 1 / params["x"]}, None

    param_sets = [{"x": x} for x in (0, float("nan"), 2, 2, 1)]
    trials = run_trials(spark, param_sets, objective, keep_going=True)
    assert [trial.status for trial in trials] == ["FAILED"] + ["FINISHED"] * 4
    assert get_best_trial(trials, MINIMIZE_RMSE).number == 3
    assert (
        len(
            run_trials(
                spark, param_sets, objective, time_limit=0, required=2, keep_going=True
            )
        )
        == 2
    )
    with pytest.raises(RuntimeError, match="every trial failed"):
        get_best_trial(trials[:1], MINIMIZE_RMSE)


def test_tune_raises_if_any_trial_fails(df):
    training_set = TrainingSet.build(df, "key", ["z"], "high")
    with pytest.raises(RuntimeError, match="trial 2"):
        tune(
            training_set,
            TreeClassifier,
            [{"max_depth": 1}, {"max_depth": 99}],
            training_set.folds(2),
            MINIMIZE_RMSE,
        )


def test_auto_regress_learns_rare_category_and_uses_requested_metric(
    spark, monkeypatch
):
    input_df = spark.range(8000).selectExpr(
        "id", "concat('c', id % 200) AS kind", "if(id % 200 = 150, 100, 0) AS y"
    )
    param_sets = [
        {"family": "linear", "regParam": 0.01},
        {"family": "tree", "maxDepth": 1},
    ]
    monkeypatch.setattr("tablemill.ml.auto.REGRESSION_SETTINGS", param_sets)
    search = auto_regress(
        input_df.where("id < 6000"),
        input_df.where("id >= 6000"),
        "id",
        ["kind"],
        "y",
        3,
        metric="mae",
    )
    assert (
        search.goal.metric == "mae"
        and len({str(trial.params) for trial in search.trials}) == 3
    )
    assert all(trial.metrics["r2"] > 0.99 for trial in search.trials)
    monkeypatch.setattr(
        "tablemill.ml.auto.REGRESSION_SETTINGS",
        [*param_sets, {"family": "forest", "maxDepth": 99}],
    )
    with pytest.raises(RuntimeError, match="no forest model"):
        auto_regress(input_df, input_df, "id", ["kind"], "y", 3)


def test_auto_preprocessor_preserves_text_in_mostly_numeric_column(frame):
    train_df = frame(
        "amount string", [*((str(number),) for number in range(99)), ("waived",)]
    )
    preprocessor = AutoPreparation.fit(train_df, ["amount"])
    features_df = preprocessor.transform(train_df.where("amount IN ('7', 'waived')"))
    assert_rows(
        features_df.select(*preprocessor.features),
        [(7.0, 0.0, ""), (49.0, 1.0, "waived")],
    )


def test_auto_preprocessor_infers_transforms_from_values(frame):
    schema = "n int, written string, kind string, flag boolean, none string"
    train_df = frame(schema, [(1, "2.5", "a ", True, ""), (3, " ", "7", False, None)])
    preprocessor = AutoPreparation.fit(train_df, train_df.columns)
    features_df = preprocessor.transform(
        frame(schema, [(None, "oops", "new", False, "x"), (9, "1", " a", None, None)])
    )
    assert rows(features_df.select(*preprocessor.features)) == [
        (2.0, 2.5, 0.0, 1.0, "new"),
        (3.0, 2.5, 0.5, 0.0, "a"),
    ]


def test_failed_runs_are_logged_but_excluded_from_search(spark, out):
    tracker = ExperimentTracker(spark, out)
    for version in (1, 2):
        with tracker.start("fine", version=version) as run:
            run.save_model(RuleModel(str(version)))
    with pytest.raises(KeyError), tracker.start("broken", version=3):
        raise KeyError
    assert_rows(
        tracker.read().select("run_status"), [("FINISHED",), ("FINISHED",), ("FAILED",)]
    )
    assert (tracker.load_newest_model(), tracker.load_newest_model(version=1)) == (
        RuleModel("2"),
        RuleModel("1"),
    )
    assert tracker.find(version=3).isEmpty()


def test_predictor_is_loaded_once_per_task(spark, out):
    class CountingPredictor:
        calls = 0

        def predict(self, features):
            self.calls += 1
            return [f"call {self.calls}"] * len(features)

    save_predictor(spark, CountingPredictor(), ["x"], out, result_type="string")
    df = spark.range(25_000, numPartitions=1).select(
        F.nullif("id", F.lit(0)).alias("x")
    )
    assert {prediction for _, prediction in rows(score_with_predictor(df, out))} == {
        None,
        "call 1",
        "call 2",
        "call 3",
    }
    with pytest.raises(ValueError, match=r"lacks the columns \['x'\]"):
        score_with_predictor(spark.range(1), out)


def test_constant_column_is_detected_across_partitions(spark):
    df = materialize(
        spark.range(12, numPartitions=4).withColumns(
            {"same": F.lit(0.9), "g": F.lit(1)}
        )
    )
    assert df.agg(F.var_pop("same")).first()[0] > 0
    assert metrics.regression_metrics(df, "same", "id").first().r2 is None
    assert fit_linear_per_group(df, ["g"], ["same"], "id").first().mse is None
    assert correlations(df, ["id", "same"]).first().correlation is None
    assert Scaler.standard(df, ["same"]).spreads == {"same": 0.0}
