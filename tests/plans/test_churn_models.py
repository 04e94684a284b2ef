import math

import numpy as np
import pytest

from tablemill.ml.persistence import load_model
from tablemill.ml.scoring import RuleModel
from tablemill.ml.tracking import ExperimentTracker
from tablemill.plans import churn
from tablemill.plans.churn import sql
from tablemill.plans.churn.accounts import FEATURES, UPDATE_SCHEMA, read_accounts
from tablemill.plans.churn.deployment import package_update_model, train_staged_model
from tablemill.sources.files import write_csv
from tests.support import assert_includes_columns, assert_rows, roc_area, rows

FEATURES_SQL = (
    f"SELECT customer_id, {', '.join(FEATURES)} FROM ({sql.COMPLETE_ACCOUNTS})"
)


@pytest.fixture(scope="module")
def accounts(duck):
    return duck(
        f"FROM ({sql.COMPLETE_ACCOUNTS}) WHERE churn IN ('Yes', 'No')"
    ).to_pandas()


def _compute_accuracy(predictions_df, accounts):
    joined = (
        predictions_df.select("customer_id", "prediction")
        .toPandas()
        .merge(accounts, on="customer_id")
    )
    return (joined.prediction == joined.churn).mean()


def test_tree_classifier(spark, data_dir, accounts, out):
    scored = churn.churn_tree_classifier(spark, data_dir, out).toPandas()
    train = scored[scored.split == "train"]
    assert len(scored) == len(accounts) and set(train.customer_id) == set(
        accounts[accounts.draw < 0.95].customer_id
    )
    leaf_stats = (
        (train.prediction == train.churn).groupby(train.leaf).agg(["size", "mean"])
    )
    assert leaf_stats["size"].min() >= 5 and leaf_stats["mean"].min() >= 0.5
    accuracy = (scored.prediction == scored.churn).groupby(scored.split).mean()
    run = ExperimentTracker(spark, out).newest()
    assert accuracy["train"] >= 0.8 and accuracy["test"] >= 0.7
    assert [
        run.metrics["test_accuracy"],
        run.metrics["train_accuracy"],
    ] == pytest.approx(accuracy.tolist())
    assert sum(count for name, count in run.metrics.items() if "_as_" in name) == len(
        scored
    ) - len(train)
    assert run.params["source_table"].endswith("churn_accounts.parquet")


def test_tree_hyperparameter_search(spark, data_dir, accounts, out):
    trials = churn.churn_tree_search(spark, data_dir, out).toPandas()
    assert trials.trial.tolist() == list(range(1, 11)) and set(trials.train_rows) == {
        (accounts.draw < 0.95).sum()
    }
    assert trials.cv_accuracy.between(0.68, 0.9).all() and trials.cv_f1.max() >= 0.55
    assert trials.index[trials.is_best].tolist() == [trials.cv_f1.idxmax()]
    tracker = ExperimentTracker(spark, out)
    assert (
        tracker.read().where(f"parent_run_id = '{tracker.newest().run_id}'").count()
        == 10
    )


def test_class_probabilities_match_leaf_class_frequencies(spark, data_dir, accounts):
    scored = (
        churn.churn_class_probabilities(spark, data_dir)
        .toPandas()
        .merge(accounts, on="customer_id")
    )
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    churn_rates = (train.churn == "Yes").groupby(train.prob_yes).mean()
    assert len(scored) == len(accounts) and scored.prob_yes.nunique() <= 8
    np.testing.assert_allclose(churn_rates.index, churn_rates)
    np.testing.assert_allclose(scored.prob_no, 1 - scored.prob_yes)
    assert ((scored.prediction == "Yes") == (scored.prob_yes > 0.5)).all()
    assert roc_area(test.churn == "Yes", test.prob_yes) >= 0.78


def test_each_account_belongs_to_exactly_one_segment(spark, data_dir, accounts):
    segments = rows(churn.churn_tree_segments(spark, data_dir))
    assert sorted(segment[0] for segment in segments) == list(range(len(segments)))
    assert sum(0.5 ** segment[1] for segment in segments) == 1
    membership_counts, num_correct = 0, 0
    for _, _, *bounds, size, churned, prediction in segments:
        lower_bounds, upper_bounds = np.array(bounds, dtype=float).reshape(-1, 2).T
        in_segment = ~(
            (accounts[FEATURES] <= lower_bounds) | (accounts[FEATURES] > upper_bounds)
        ).any(axis=1)
        assert (size, churned) == (
            in_segment.sum(),
            (accounts.churn[in_segment] == "Yes").sum(),
        )
        assert prediction == ("Yes" if 2 * churned > size else "No")
        membership_counts = membership_counts + in_segment
        num_correct = num_correct + (accounts.churn[in_segment] == prediction).sum()
    assert (membership_counts == 1).all() and num_correct >= 0.76 * len(accounts)


def test_auto_classification(spark, data_dir, duck, out):
    result = churn.churn_auto_classification(spark, data_dir, out)
    assert_includes_columns(
        result,
        duck(
            "SELECT customer_id, churn FROM churn_accounts WHERE churn IN ('Yes', 'No')"
        ),
    )
    scored = result.toPandas()
    assert (
        scored[scored.prediction == "No"].probability.max()
        < scored[scored.prediction == "Yes"].probability.min()
    )

    def compute_f1(split):
        actual, predicted = (
            scored[scored.split == split][name] == "Yes"
            for name in ("churn", "prediction")
        )
        return 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum())

    test = scored[scored.split == "test"]
    trials = spark.read.parquet(f"{out}/trials").toPandas()
    assert (
        compute_f1("test") >= 0.55
        and roc_area(test.churn == "Yes", test.probability) >= 0.78
    )
    assert set(trials.family) == {"logistic", "tree", "forest"} and set(
        trials.status
    ) == {"FINISHED"}
    assert trials.score.max() == pytest.approx(compute_f1("validate"))
    scored_by_key = (
        ExperimentTracker(spark, out)
        .load_newest_model()
        .transform(result.select("customer_id"))
    )
    assert_includes_columns(
        scored_by_key,
        result.select("customer_id", "probability", "prediction").toArrow(),
    )


def test_batch_inference_appends_on_rerun(spark, data_dir, duck, accounts, out):
    first_result = churn.churn_batch_inference(spark, data_dir, out, database="batch")
    assert_includes_columns(
        first_result,
        duck(f"{FEATURES_SQL} WHERE churn IN ('Yes', 'No') AND draw >= 0.8"),
    )
    assert _compute_accuracy(first_result, accounts) >= 0.73
    assert_includes_columns(
        load_model(spark, f"{out}/model").transform(first_result.drop("prediction")),
        first_result.toArrow(),
    )

    assert_rows(
        churn.churn_batch_inference(spark, data_dir, out, database="batch"),
        rows(first_result) * 2,
    )
    table_metadata = {
        name: value
        for name, value, _ in spark.sql("DESCRIBE EXTENDED batch.inferences").collect()
    }
    assert table_metadata["Statistics"].endswith(f" {2 * first_result.count()} rows")


def test_staged_scoring_is_idempotent(spark, data_dir, duck, accounts, tmp_path, out):
    export_df = read_accounts(spark, data_dir)
    csv_dir = str(tmp_path / "csv")
    model_dir = str(tmp_path / "model")
    write_csv(export_df, csv_dir)
    train_staged_model(export_df, model_dir)
    first_result = churn.score_account_export(spark, csv_dir, model_dir, out).toArrow()
    second_result = churn.score_account_export(spark, csv_dir, model_dir, out)
    assert_rows(second_result, first_result)
    assert_rows(spark.read.parquet(f"{out}/raw"), export_df.toArrow())
    assert_rows(spark.read.parquet(f"{out}/features"), duck(FEATURES_SQL))
    assert _compute_accuracy(second_result, accounts) >= 0.76


def test_ab_scoring_splits_traffic_evenly(spark, data_dir, duck, out):
    result = churn.churn_ab_scoring(spark, data_dir, out)
    inputs_sql = "FROM (SELECT customer_id, tenure, monthly_charges FROM churn_accounts) WHERE COLUMNS(*) IS NOT NULL"
    assert_includes_columns(result, duck(inputs_sql))
    log = result.toPandas()
    is_champion = log.model_served == "champion"
    assert abs(is_champion.sum() - len(log) / 2) <= 2.5 * math.sqrt(len(log))
    at_risk = (log.tenure <= np.where(is_champion, 12, 24)) & (
        log.monthly_charges > np.where(is_champion, 60, 80)
    )
    assert ((log.prediction == "Yes") == at_risk).all()
    assert ("Yes", None, at_risk.sum()) in rows(
        spark.read.parquet(f"{out}/prediction_counts")
    )


def test_ab_scoring_uses_custom_models_and_traffic_split(spark, data_dir):
    models = {"old": RuleModel("'No'"), "new": RuleModel("'Yes'")}
    log = churn.churn_ab_scoring(
        spark, data_dir, models=models, shares={"old": 90, "new": 10}
    ).toPandas()
    assert (log.prediction == "Yes").mean() == pytest.approx(0.1, abs=0.03)


def test_incoming_updates_are_logged_exactly_once(spark, frame, tmp_path, out):
    input_dir = str(tmp_path / "arrivals")
    model_dir = str(tmp_path / "model")
    package_update_model(
        frame("customer_id string, senior_citizen int", [("a", 1)]), model_dir
    )
    matched = (1, "a", None, False, 10, 50.0, 400.0, None)
    unmatched = (2, "b", None, False, 10, 50.0, 400.0, None)
    zero_tenure = (3, "a", None, False, 0, 50.0, 0.0, None)
    deleted = (4, "a", None, True, None, None, None, None)
    for batch in ([matched, matched, deleted], [unmatched, matched, zero_tenure]):
        frame(UPDATE_SCHEMA, batch).write.parquet(input_dir, "append")
        log = churn.score_arriving_updates(spark, input_dir, model_dir, out)
    expected = [(1, 1, 40.0, 0.5), (2, None, 40.0, None), (3, 1, None, None)]
    assert_rows(
        log.select("update_id", "senior_citizen", "average_charge", "probability"),
        expected,
    )
