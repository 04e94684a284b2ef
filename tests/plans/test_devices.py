from hashlib import md5

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablemill.ml.tracking import ExperimentTracker, get_latest_and_best_runs
from tablemill.plans import devices
from tablemill.plans.devices.models import FEATURES
from tests.support import assert_rows, least_squares, rows


@pytest.fixture(scope="module")
def readings(duck):
    return duck("FROM device_readings").to_pandas()


def test_approximate_quartiles_stay_within_the_rank_error(spark, data_dir, readings):
    estimates = rows(devices.readings_approx_quartiles(spark, data_dir))
    assert len(estimates) == 12
    for col_name, quartile, count, estimate in estimates:
        values = readings[col_name].dropna()
        assert count == len(values) and (values == estimate).any()
        assert (values < estimate).sum() <= (quartile / 4 + 0.001) * count + 1
        assert (values <= estimate).sum() >= (quartile / 4 - 0.001) * count - 1


def test_cross_validation(spark, data_dir, readings):
    valid_readings = readings.dropna(subset=[*FEATURES, "label"])
    folds = valid_readings.record_id.map(
        lambda key: int(md5(f"42:{key}".encode()).hexdigest()[:8], 16) % 5
    )
    expected = []
    for fold in range(5):
        train = valid_readings[folds != fold]
        holdout = valid_readings[folds == fold]
        residuals = holdout.label - least_squares(train, FEATURES, train.label, holdout)
        mse = (residuals**2).mean()
        expected.append(
            (
                str(fold),
                len(holdout),
                mse**0.5,
                residuals.abs().mean(),
                1 - mse / holdout.label.var(ddof=0),
            )
        )
    expected.append(
        ("mean", len(valid_readings), *np.mean([row[2:] for row in expected], axis=0))
    )
    assert_rows(devices.readings_cross_validation(spark, data_dir), expected)


def test_linear_fits(spark, data_dir, readings):
    expected = []
    for device_id, group in readings.dropna().groupby("device_id"):
        design_matrix = np.column_stack([np.ones(len(group)), group[FEATURES]])
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, group.label)
        fit = (
            [*coefficients, ((design_matrix @ coefficients - group.label) ** 2).mean()]
            if rank == 4
            else [None] * 5
        )
        expected.append((int(device_id), len(group), *fit))
    assert_rows(devices.device_linear_fits(spark, data_dir), expected)


def test_scoring_uses_saved_forest_for_each_device(spark, data_dir, readings, out):
    models = (
        devices.device_forest_training(spark, data_dir, out)
        .toPandas()
        .set_index("device_id")
        .sort_index()
    )
    scored = devices.device_routed_scoring(
        spark, data_dir, forests_dir=f"{out}/forests"
    ).toPandas()
    scored = readings.merge(scored, on=["record_id", "device_id"], validate="1:1")
    has_model = scored.device_id.isin(models.index) & scored[FEATURES].notna().all(
        axis=1
    )
    assert len(scored) == len(readings) and scored.prediction.notna().equals(has_model)

    by_device = (
        scored.dropna()
        .assign(error=lambda df: (df.prediction - df.label) ** 2)
        .groupby("device_id")
    )
    np.testing.assert_array_equal(models.n_used, by_device.size())
    np.testing.assert_allclose(
        models.label_variance, by_device.label.var(ddof=0), atol=1e-12
    )
    np.testing.assert_allclose(models.mse, by_device.error.mean(), atol=1e-12)
    assert (models.mse <= models.label_variance / 2)[
        models.n_used >= 100
    ].all() and models.model_ref.is_unique
    predictions = scored[has_model].groupby("device_id").prediction
    assert (predictions.min() >= by_device.label.min()).all() and (
        predictions.max() <= by_device.label.max()
    ).all()
    assert get_latest_and_best_runs(
        ExperimentTracker(spark, out).read(), "device", "mse"
    ).count() == len(models)


def test_linear_scoring_reproduces_training_mse(spark, data_dir, readings):
    scored = devices.device_linear_scoring(spark, data_dir)
    mse_df = (
        scored.groupBy("device_id")
        .agg(F.avg(F.col("residual") ** 2).alias("mse"))
        .dropna()
    )
    assert scored.count() == len(readings)
    assert_rows(
        mse_df,
        devices.device_linear_fits(spark, data_dir)
        .select(*mse_df.columns)
        .dropna()
        .toArrow(),
    )


def test_custom_models_predict_held_out_readings(spark, data_dir):
    metrics = (
        devices.device_custom_models(spark, data_dir)
        .where("split = 'test' AND readings >= 50")
        .toPandas()
    )
    assert len(metrics) and (metrics.r2 > 0.5).all()
