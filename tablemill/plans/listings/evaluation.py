"""Evaluation helpers for price models. Metrics are computed on the test split, on the original price scale."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from tablemill.ml.metrics import metrics_to_dict, regression_metrics
from tablemill.operators.splitting import filter_splits
from tablemill.plans.listings.columns import PRICE_COL


def score_known_categories(model: Any, listings: DataFrame) -> DataFrame:
    """Score only the listings whose categorical values were all seen during training."""
    return model.transform(listings.filter(model.knows()))


def compute_price_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Return ``test_rows``, ``test_rmse``, ``test_mse``, ``test_mae`` and ``test_r2`` for the scored test split."""
    metrics = regression_metrics(filter_splits(scored, "test"), PRICE_COL)
    return metrics_to_dict(metrics, "rows", "rmse", "mse", "mae", "r2", prefix="test_")
