"""Batch and streaming scoring of listings with trained price models."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tablemill.ml.linear import fit_least_squares
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.scoring import (
    load_predictor_signature,
    save_predictor,
    score_with_predictor,
)
from tablemill.operators.cleaning import coerce_types
from tablemill.plans.listings.columns import (
    MISSING_INDICATOR_COLS,
    KEY,
    NUMERIC_COLS,
    PRICE_COL,
    CATEGORICAL_COLS,
)
from tablemill.plans.listings.preparation import read_raw_listings
from tablemill.streaming.scoring import append_to_files
from tablemill.streaming.triggers import read_file_stream
from tablemill.workspace import Workspace

CLEAN_SCHEMA = ", ".join(
    [
        f"{KEY} bigint",
        *(f"{name} string" for name in CATEGORICAL_COLS),
        *(
            f"{name} double"
            for name in [*NUMERIC_COLS, PRICE_COL, *MISSING_INDICATOR_COLS]
        ),
    ]
)
SIZE_FEATURES = ["accommodates", "bedrooms", "bathrooms", "room_type"]


def train_size_model(listings: DataFrame, model_dir: str) -> None:
    """Fit and save a linear price model using only features available for new listings: size and room type."""
    save_model(
        listings.sparkSession,
        fit_least_squares(listings, SIZE_FEATURES, PRICE_COL),
        model_dir,
    )


def score_arriving_listings(
    spark: SparkSession, listings_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Score new files of cleaned listings, one file per micro-batch, and return all predictions written so far.

    ``model_dir`` can point to any saved price model, such as one from ``train_size_model`` or ``price_linear_one_hot``.
    """
    workspace = Workspace(spark, "listing_stream", output_dir)
    stream = read_file_stream(spark, listings_dir, CLEAN_SCHEMA, files_per_batch=1)
    scored = (
        load_model(spark, model_dir)
        .transform(stream)
        .select(KEY, PRICE_COL, "prediction")
    )
    return append_to_files(
        scored, workspace.path("predictions"), workspace.path("checkpoint")
    )


class DefaultPricePredictor:
    """Fallback predictor that averages two hard-coded decision trees."""

    features = ("accommodates", "bathrooms", "bedrooms", "minimum_nights")

    def predict(self, listings: pd.DataFrame) -> np.ndarray:
        capacity_estimate = np.select(
            [listings.accommodates <= 2, listings.bathrooms <= 1.5], [95, 180], 310
        )
        bedroom_estimate = np.select(
            [listings.bedrooms > 1, listings.minimum_nights < 30], [260, 125], 105
        )
        return (capacity_estimate + bedroom_estimate) / 2


def price_external_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictor_dir: str | None = None,
) -> DataFrame:
    """Score all raw listings with a saved single-node predictor. Rows with missing features get a null prediction."""
    if predictor_dir is None:
        predictor_dir = Workspace(spark, "guide_price", output_dir).path("predictor")
        save_predictor(
            spark,
            DefaultPricePredictor(),
            DefaultPricePredictor.features,
            predictor_dir,
        )
    listings = coerce_types(
        read_raw_listings(spark, data_dir), dict.fromkeys(NUMERIC_COLS, "double")
    )
    feature_cols = load_predictor_signature(spark, predictor_dir)["features"]
    return score_with_predictor(listings, predictor_dir).select(
        KEY, *feature_cols, "prediction"
    )
