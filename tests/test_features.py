from pathlib import Path

import pytest

from tablemill.features.lookups import (
    FeatureLookup,
    LookupModel,
    OnDemandFeature,
    SqlFunction,
)
from tablemill.features.tables import FeatureTable, KeyViolationError
from tablemill.features.transforms import CategoryEmbedding, Imputer, Scaler
from tablemill.ml.linear import LinearModel
from tablemill.ml.persistence import load_model, save_model
from tests.support import assert_rows, rows


@pytest.fixture
def table(frame, out):
    features = frame("key int, a int, b int", [(1, 10, 100), (2, 20, 200)])
    return FeatureTable.create(features, out, ["key"], tags={"x": "y"})


@pytest.mark.parametrize("keys", [[1, 1], [1, None]])
def test_create_rejects_duplicate_or_null_keys_before_writing(frame, out, keys):
    with pytest.raises(KeyViolationError):
        FeatureTable.create(frame("key int", [(key,) for key in keys]), out, ["key"])
    assert not Path(out).exists()


def test_merge_is_idempotent_and_overwrites_with_nulls(frame, table):
    for _ in range(2):
        table.merge(frame("key int, c string, a int", [(2, "x", None), (3, "y", 30)]))
        assert_rows(
            table.read(), [(1, 10, 100, None), (2, None, 200, "x"), (3, 30, None, "y")]
        )
    assert_rows(
        table.changes(0),
        [(2, "update", 20, None, 200, 200), (3, "insert", None, 30, None, None)],
    )
    assert table.changes(1, 2).isEmpty() and table.latest.properties["tags"] == {
        "x": "y"
    }
    with pytest.raises(KeyViolationError):
        table.merge(frame("key int, a int", [(1, 1), (1, 2)]))


def test_overwrite_preserves_schema_and_keys_cannot_be_dropped(frame, table):
    table.overwrite(frame("key int, b int", [(5, 500)]))
    assert rows(table.read()) == [(5, None, 500)]
    with pytest.raises(ValueError, match="key columns"):
        table.drop_features("key")


def test_lookup_reads_latest_version_unless_pinned(frame, table, as_if_large):
    table.merge(frame("key int, a int", [(1, 11)]))
    input_df = frame("who int, b int", [(1, -1), (9, -1), (None, -1)])
    lookup = FeatureLookup(table.path, keys=["who"], found="found")
    assert_rows(
        lookup.transform(input_df),
        [(1, -1, 11, True), (9, -1, None, False), (None, -1, None, False)],
    )
    assert rows(
        FeatureLookup(table.path, ["a"], version=0).transform(frame("key int", [(1,)]))
    ) == [(1, 10)]


def test_point_in_time_lookup_does_not_leak_future_values(frame, out):
    history_df = frame(
        "key int, since int, x int", [(1, 10, 1), (1, 20, None), (1, 30, 3)]
    )
    path = FeatureTable.create(history_df, out, ["key"], time="since").path
    input_df = frame("key int, at int", [(1, 9), (1, 10), (1, 29), (1, 99)])
    assert_rows(
        FeatureLookup(path, time="at").transform(input_df),
        [(1, 9, None), (1, 10, 1), (1, 29, None), (1, 99, 3)],
    )
    with pytest.raises(ValueError, match="needs a time"):
        FeatureLookup(path).transform(input_df)


def test_saved_model_restores_lookup_and_on_demand_feature(
    spark, frame, table, tmp_path
):
    ratio = SqlFunction(
        "test_ratio", {"top": "double", "a": "double"}, "double", "try_divide(top, a)"
    )
    steps = [FeatureLookup(table.path), OnDemandFeature("ratio", ratio, {"top": "b"})]
    save_model(
        spark,
        LookupModel(steps, LinearModel(1.0, {"ratio": 2.0})),
        str(tmp_path / "model"),
    )
    predictions = load_model(spark, str(tmp_path / "model")).transform(
        frame("key int", [(1,), (3,)])
    )
    assert_rows(predictions.select("key", "prediction"), [(1, 21.0), (3, None)])
    assert rows(spark.sql("SELECT test_ratio(1, 4), test_ratio(1, 0)")) == [
        (0.25, None)
    ]


def test_imputers(frame):
    values = [(1, None, "b"), (2, None, "a"), (3, None, None), (10, None, None)]
    train_df = frame("x double, none double, s string", values)
    nulls_df = frame(train_df.schema, [(None, None, None)])
    assert rows(Imputer.fit(train_df, ["x", "none"], "mean").transform(nulls_df)) == [
        (4.0, None, None)
    ]
    assert rows(Imputer.fit(train_df, ["x", "none"], "median").transform(nulls_df)) == [
        (2.0, None, None)
    ]
    assert rows(Imputer.fit(train_df, ["s"], "mode").transform(nulls_df)) == [
        (None, None, "a")
    ]


def test_scalers_with_constant_and_all_null_columns(frame):
    train_df = frame(
        "x int, same double, none int", [(1, 0.1, None), (3, 0.1, None), (5, 0.1, None)]
    )
    test_df = frame(train_df.schema, [(8, 9.0, 1), (None, None, None)])
    for scaler, expected in [
        (Scaler.standard(train_df, train_df.columns), 4.0),
        (Scaler.standard(train_df, train_df.columns, centre=True), 2.5),
        (Scaler.robust(train_df, train_df.columns), 2.0),
    ]:
        assert rows(scaler.transform(test_df).drop(*train_df.columns)) == [
            (expected, 0.0, None),
            (None, None, None),
        ]


def test_category_embedding_treats_out_of_vocabulary_words_as_zero_vectors(frame):
    embedding = CategoryEmbedding.fit(
        frame("s string", [("a b",), ("a c",), (None,)] * 5), ["s"], "vector", size=3
    )
    vectors = dict(
        rows(
            embedding.transform(
                frame("s string", [("a",), ("a  new",), ("NULL",), (None,), (" ",)])
            )
        )
    )
    assert vectors["a  new"] == pytest.approx([value / 2 for value in vectors["a"]])
    assert vectors["NULL"] == vectors[None] != vectors[" "] == [0.0] * 3
