import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablemill.ml.grouped_custom import fit_per_group
from tablemill.ml.grouped_forest import GroupModelStore, fit_forest_per_group
from tablemill.ml.grouped_linear import fit_linear_per_group, score_linear_per_group
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.routing import GroupPartitions
from tests.support import assert_rows, exact_least_squares, rows, settings

SCHEMA = "key int, g string, a double, b double, y double"


@pytest.fixture
def readings(frame):
    points = np.random.default_rng(0).random((600, 2)).tolist()
    records = [
        *(("plane", a, b, 1 + 2 * a - 3 * b) for a, b in points),
        *(("step #1", a, b, float(a > 0.5)) for a, b in [*points, (1e12, 0.0)]),
        *(("constant", a, 0.1, b) for a, b in points[:9]),
        *(("collinear", a, 0.7 - 3 * a, b) for a, b in points[:9]),
        ("single", 0.3, 0.3, 0.1),
        ("unlabelled", 0.3, 0.3, None),
        ("plane", None, 0.3, 99.0),
        (None, 0.3, 0.3, 99.0),
    ]
    return frame(SCHEMA, [(key, *row) for key, row in enumerate(records)])


def test_linear_fit_is_null_without_unique_solution(readings):
    models_df = fit_linear_per_group(readings, ["g"], ["a", "b"], "y")
    actual = {
        group: [count, intercept, *weights, mse]
        for group, count, intercept, weights, mse in rows(models_df)
    }
    assert actual.pop("plane") == pytest.approx(
        [600, 1, 2, -3, 0]
    ) and None not in actual.pop("step #1")
    assert actual == {
        "constant": [9, *[None] * 4],
        "collinear": [9, *[None] * 4],
        "single": [1, *[None] * 4],
    }
    assert (
        score_linear_per_group(readings, models_df, ["g"], ["a", "b"])
        .where("abs(prediction - y) < 1e-12")
        .count()
        == 600
    )


def test_forests_generalize_and_scores_are_independent_of_partition_size(
    frame, readings
):
    forests = fit_forest_per_group(readings, "g", "key", ["a", "b"], "y")
    assert rows(
        forests.models.where("g = 'single'").select("n_used", "label_variance", "mse")
    ) == [(1, 0.0, 0.0)]
    test_rows = [
        ("plane", 0.5, 0.25, 1.25),
        ("step #1", 0.2, 0.5, 0),
        ("step #1", 7, -7, 1),
        ("single", 9, 9, 0.1),
    ]
    test_rows += [
        ("plane", None, 0.5, None),
        ("unlabelled", 0.3, 0.3, None),
        (None, 0.3, 0.3, None),
    ]
    scored_pdf = forests.transform(
        frame(SCHEMA, [(key, *row) for key, row in enumerate(test_rows)])
    ).toPandas()
    assert len(scored_pdf) == len(test_rows)
    np.testing.assert_allclose(scored_pdf.prediction, scored_pdf.y, atol=0.2)
    assert_rows(
        forests.transform(readings, rows_per_part=50), rows(forests.transform(readings))
    )


def test_group_forest_is_independent_of_other_groups(readings):
    def fit_constant_group_forest(df):
        return rows(
            fit_forest_per_group(df, "g", "key", ["a", "b"], "y").models.where(
                "g = 'constant'"
            )
        )

    assert fit_constant_group_forest(readings) == fit_constant_group_forest(
        readings.where("g = 'constant'")
    )


def test_model_store_returns_latest_forest_per_group(spark, frame, out):
    store, train_df = GroupModelStore(spark, out), frame(
        SCHEMA, [(1, "a #1", 0, 0, 1), (2, "b", 0, 0, 2)]
    )
    model_refs = dict(
        rows(
            store.add(fit_forest_per_group(train_df, "g", "key", ["a"], "y")).select(
                "g", "model_ref"
            )
        )
    )
    store.add(
        fit_forest_per_group(
            train_df.where("key = 1").withColumn("y", F.lit(5)), "g", "key", ["a"], "y"
        )
    )
    assert_rows(
        store.newest().transform(train_df).select("g", "prediction"),
        [("a #1", 5.0), ("b", 2.0)],
    )
    original_model = GroupModelStore.load(spark, model_refs["a #1"])
    assert_rows(
        original_model.transform(train_df).select("g", "prediction"),
        [("a #1", 1.0), ("b", None)],
    )
    with pytest.raises(ValueError, match="holds models for"):
        store.add(fit_forest_per_group(train_df, "g", "key", ["b"], "y"))


@pytest.mark.parametrize("rows_per_part", [1_000, 100_000])
def test_custom_estimator_fits_one_model_per_group_regardless_of_size(
    spark, frame, out, rows_per_part
):
    class MeanRegressor(tuple):
        def summarize(self, features, labels):
            assert list(features) == ["a", "b"] and len(labels) <= 1.2 * rows_per_part
            return labels.sum(), len(labels)

        def merge(self, left, right):
            return left[0] + right[0], left[1] + right[1]

        def finish(self, summary):
            return MeanRegressor(summary)

        def predict(self, features):
            return [self[0] / self[1]] * len(features)

    large_group_df = spark.range(50_001).selectExpr("id", "'large'", "id", "0", "id")
    train_df = frame(SCHEMA, [(-1, "small", 0, 0, 5)]).union(large_group_df)
    models = fit_per_group(
        train_df, "g", "key", ["a", "b"], "y", MeanRegressor(), rows_per_part
    )
    assert_rows(models.models.select("g", "n_used"), [("large", 50_001), ("small", 1)])

    save_model(spark, models, out)
    test_rows = [
        ("large", -9, 0, 25_000),
        ("large", 1e6, 0, 25_000),
        ("small", 99, 0, 5),
    ]
    test_rows += [("large", None, 0, None), ("other", 0, 0, None)]
    scored_df = load_model(spark, out).transform(
        frame(SCHEMA, [(key, *row) for key, row in enumerate(test_rows)])
    )
    assert_rows(
        scored_df.select("key", "prediction"), rows(scored_df.select("key", "y"))
    )


def test_distributed_forest_matches_single_task_forest(readings):
    single_task_forests, distributed_forests = (
        fit_forest_per_group(
            readings, "g", "key", ["a", "b"], "y", max_depth=3, rows_per_part=size
        )
        for size in (10_000, 250)
    )
    assert_rows(
        distributed_forests.transform(readings),
        rows(single_task_forests.transform(readings)),
    )
    assert_rows(
        distributed_forests.models.drop("forest"),
        rows(single_task_forests.models.drop("forest")),
    )


def test_forests_fit_long_tailed_features_and_wide_tables(spark):
    rng = np.random.default_rng(0)
    feature_cols = [f"x{i}" for i in range(17)]
    pdf = pd.DataFrame(rng.random((8000, 17)), columns=feature_cols).assign(
        key=range(8000), g=["tail", "wide"] * 4000
    )
    pdf["x0"] = rng.lognormal(0, 2.5, 8000)
    pdf["y"] = np.where(pdf.g == "tail", pdf.x0, np.sin(9 * pdf.x15) + pdf.x16)
    models_df = fit_forest_per_group(
        spark.createDataFrame(pdf), "g", "key", feature_cols, "y"
    ).models
    assert rows(models_df.selectExpr("mse < label_variance / 4")) == [(True,), (True,)]


def test_skewed_group_is_split_across_tasks_without_forced_skew_join_optimization(
    spark, as_if_large
):
    df = spark.range(30_000).withColumn(
        "g", F.when(F.col("id") % 3 > 0, F.col("id") % 1000).otherwise(-1)
    )
    with settings(spark, {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}):
        task_counts_df = GroupPartitions.deal(df, ["g"], "id", 500).reduce(
            lambda partition: {TaskContext.get().partitionId()},
            set.union,
            lambda ids: [len(ids)],
            "tasks int",
        )
        assert dict(rows(task_counts_df))[-1] == 8


def test_linear_fit_has_unique_solution_with_extreme_outlier(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).random((675, 3)), columns=["a", "b", "y"]
    ).assign(g=1)
    pdf.loc[7, ["a", "b"]] = 99_999_999.0
    model = fit_linear_per_group(
        spark.createDataFrame(pdf), ["g"], ["a", "b"], "y", rows_per_part=100
    ).first()
    np.testing.assert_allclose(
        [model.intercept, *model.weights],
        exact_least_squares(pdf[["a", "b"]], pdf.y),
        1e-6,
    )
