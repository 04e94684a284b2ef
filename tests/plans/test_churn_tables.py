import json
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from tablemill.features.tables import FeatureTable
from tablemill.functions.parsing import NULL_PLACEHOLDERS
from tablemill.plans import churn
from tablemill.plans.churn import sql
from tablemill.plans.churn.accounts import (
    TRAIN_VAL_TEST_RATIOS,
    UPDATE_SCHEMA,
    read_accounts,
    read_updates,
)
from tablemill.plans.churn.engineering import EMBEDDING_COLS
from tablemill.sources.files import write_csv
from tests.support import assert_includes_columns, assert_rows, rows


def test_export_preparation(spark, frame, data_dir, tmp_path, out):
    defaults = {
        "partner": "Yes",
        "tenure": 3,
        "payment_method": "card",
        "monthly_charges": 50.0,
        "total_charges": " 7 ",
    }
    defaults |= {
        "gender": "F",
        "churn": "No",
        "senior_citizen": 0,
        "online_backup": "None",
    }
    overrides = {
        "null": {
            "partner": "NULL",
            "gender": "",
            "total_charges": "n/a",
            "churn": "Yes",
            "senior_citizen": 1,
        },
        "rare but valuable": {
            "payment_method": "invoice",
            "churn": None,
            "senior_citizen": None,
        },
        "rare and cheap": {"payment_method": "voucher", "monthly_charges": 5.0},
        "negative": {"total_charges": "-1"},
        "nearly empty": dict.fromkeys(defaults),
    }
    accounts = [
        {**defaults, **overrides.get(key, {}), "customer_id": key}
        for key in [*overrides, *"abcdef"]
    ]
    write_csv(
        frame(read_accounts(spark, data_dir).schema, accounts), str(tmp_path / "csv")
    )

    result = churn.prepare_account_export(spark, str(tmp_path / "csv"), out)
    actual = result[
        "customer_id",
        "partner",
        "gender",
        "total_charges",
        "churn",
        "senior_citizen",
        "online_backup",
    ]
    expected = [
        (key, "Yes", "F", 7.0, False, False, None)
        for key in [*"abcdef", "rare but valuable"]
    ]
    expected += [
        ("null", "No", None, None, True, True, None),
        ("nearly empty", "No", None, None, False, False, None),
    ]
    assert_rows(actual, expected)
    report = json.loads(Path(out, "row_counts.json").read_text())
    assert (report["before"], report["after"]) == (11, 9) and "online_backup" in report[
        "dropped_columns"
    ]
    assert set(rows(result.select("dropped_columns"))) == {
        (",".join(report["dropped_columns"]),)
    }
    assert "online_backup" not in spark.read.parquet(f"{out}/train").columns


def test_stratified_split_preserves_ratios_per_gender(spark, data_dir, duck, out):
    result = churn.churn_stratified_split(spark, data_dir, out)
    assert_includes_columns(
        result, duck("SELECT customer_id, gender FROM churn_accounts")
    )
    for _, stratum in result.toPandas().groupby("gender", dropna=False):
        for split, ratio in TRAIN_VAL_TEST_RATIOS.items():
            assert abs((stratum.split == split).sum() - ratio * len(stratum)) <= 1
    assert (
        spark.read.parquet(f"{out}/class_shares").select("dataset").distinct().count()
        == 4
    )


def test_feature_vectors(spark, data_dir, duck):
    result = churn.churn_feature_vectors(spark, data_dir)
    assert_includes_columns(result, duck(sql.SCALED_NUMERIC_FEATURES))
    accounts = result.toPandas().merge(
        duck("FROM churn_accounts").to_pandas(), on="customer_id"
    )
    vectors = np.vstack(accounts.features)
    assert vectors.shape[1] == 8 and np.isfinite(vectors).all()
    np.testing.assert_array_equal(vectors[:, :3], accounts[result.columns[2:5]])
    texts = (
        accounts[EMBEDDING_COLS]
        .fillna("unknown")
        .replace(list(NULL_PLACEHOLDERS), "unknown")
        .agg(" ".join, axis=1)
    )
    mean_embeddings = list(map(tuple, vectors[:, 3:]))
    accounts = accounts.assign(
        text=texts, tokens=texts.str.split().map(frozenset), mean=mean_embeddings
    )
    assert accounts.groupby("text")["mean"].nunique().max() == 1
    assert accounts.groupby("mean").tokens.nunique().max() == 1


def test_feature_table_is_written_only_for_a_valid_key(spark, tables, out):
    update = {
        "update_id": 1,
        "customer_id": "a",
        "changed_at": datetime(2024, 1, 1),
        "is_deleted": False,
    }
    violations = churn.feature_key_violations(
        spark, tables(account_updates=(UPDATE_SCHEMA, [update, update])), out
    )
    assert (
        rows(violations) == [("a", datetime(2024, 1, 1), "repeat", 2, 1)]
        and not Path(out).exists()
    )
    assert churn.feature_key_violations(
        spark, tables(account_updates=(UPDATE_SCHEMA, [update])), out
    ).isEmpty()
    assert FeatureTable(spark, f"{out}/features").read().count() == 1


def test_serving_table_handles_out_of_order_updates(
    spark, data_dir, duck, tmp_path, out
):
    updates = read_updates(spark, data_dir)
    input_dir = str(tmp_path / "arrivals")
    for batch_df in (updates.where("changed_at >= '2024-04-01'"), updates):
        batch_df.repartition(2).write.parquet(input_dir, "append")
        result = churn.sync_online_features(spark, input_dir, out, files_per_batch=1)
    assert_includes_columns(
        result,
        duck(
            f"SELECT * EXCLUDE is_deleted FROM ({sql.latest_updates_sql()}) WHERE NOT is_deleted"
        ),
    )


def test_clustered_files_are_globally_sorted_by_key(spark, data_dir, duck, out):
    result = churn.updates_clustered_layout(spark, data_dir, out)
    assert_includes_columns(
        result, duck("SELECT update_id, customer_id, tenure FROM account_updates")
    )
    rows_by_file = [
        rows(pq.read_table(path, columns=result.columns[:3]))
        for path in sorted(Path(out).rglob("*.parquet"))
    ]
    assert_rows(
        result,
        [
            (*row, file_index)
            for file_index, file_rows in enumerate(rows_by_file)
            for row in file_rows
        ],
    )
    keys = [
        [(value is not None, value) for value in row[1:]]
        for file_rows in rows_by_file
        for row in file_rows
    ]
    assert keys == sorted(keys)
    assert len(rows_by_file) >= 8 and max(map(len, rows_by_file)) <= 2 * len(
        keys
    ) / len(rows_by_file)


def test_table_statistics(spark, data_dir, duck):
    result = churn.account_table_statistics(spark, data_dir)
    assert_includes_columns(
        result,
        duck(f"SELECT column_name, null_count FROM ({sql.CHURN_MISSING_REPORT})"),
    )
    tenure_sql = "SELECT min(tenure)::VARCHAR AS minimum, max(tenure)::VARCHAR AS maximum FROM churn_accounts"
    assert_includes_columns(result.where("column_name = 'tenure'"), duck(tenure_sql))


def test_feature_table_history(spark, tables):
    march, may, june = (datetime(2024, month, 1) for month in (3, 5, 6))
    updates = [
        (1, "a", march, False, 5),
        (1, "a", march, False, 5),
        (2, "a", march, False, None),
    ]
    updates += [
        (3, "b", march, False, 7),
        (4, "b", may, False, 8),
        (5, "b", june, True, None),
    ]
    updates += [(6, "c", june, False, 9), (7, None, may, False, 1)]
    accounts = (
        "customer_id string, observed_at timestamp_ntz",
        [("a", march), ("b", may), ("c", may), ("d", None)],
    )
    updates = [(*row, None, None, None) for row in updates]
    data_dir = tables(account_updates=(UPDATE_SCHEMA, updates), churn_accounts=accounts)
    expected = [(0, 2, 2, 0, 0, 2, 12), (1, 4, 2, 1, 0, 2, 8), (2, 2, 0, 0, 2, 1, 0)]
    assert_rows(churn.account_features_history(spark, data_dir), expected)
