"""Versioned tables and feature tables for listings."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.lookups import FeatureLookup, fit_with_feature_lookups
from tablemill.features.tables import FeatureTable
from tablemill.functions.columns import numeric_columns, row_mean, total
from tablemill.functions.hashing import SEED
from tablemill.ml.persistence import load_model, save_model
from tablemill.operators.cleaning import coerce_types
from tablemill.operators.reshaping import union_all
from tablemill.operators.splitting import SPLIT_COL, filter_splits
from tablemill.plans.listings.columns import (
    DETAIL_SCORE_COLS,
    KEY,
    NEIGHBOURHOOD_COL,
    PRICE_COL,
)
from tablemill.plans.listings.preparation import (
    load_model_dataset,
    read_raw_listings,
    filter_short_stays,
)
from tablemill.sources.versioned import VersionedTable
from tablemill.workspace import Workspace


def listings_versioned_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write unpartitioned, partitioned and superhost-only table versions, then aggregate each by neighbourhood.

    The first is read back by version number, the second by commit timestamp and the third as the latest snapshot.
    """
    table = VersionedTable(
        spark, Workspace(spark, "listing_versions", output_dir).path("listings")
    )
    listings = read_raw_listings(spark, data_dir)
    initial_version = table.write(listings, partition_by=[])
    partitioned_version = table.write(listings, partition_by=[NEIGHBOURHOOD_COL])
    superhost_version = table.write(listings.filter(F.col("host_is_superhost") == "t"))

    snapshots = {
        initial_version.number: table.read(initial_version.number),
        partitioned_version.number: table.read(as_of=partitioned_version.committed_at),
        superhost_version.number: table.read(),
    }
    return (
        union_all(
            snapshot.withColumn("table_version", F.lit(version))
            for version, snapshot in snapshots.items()
        )
        .groupBy(
            "table_version",
            F.nullif(NEIGHBOURHOOD_COL, F.lit("")).alias("neighbourhood"),
        )
        .agg(
            F.count("*").alias("listings"), total("number_of_reviews").alias("reviews")
        )
        .withColumn("is_latest", F.col("table_version") == table.version().number)
    )


def _select_numeric_features(listings: DataFrame) -> DataFrame:
    numeric_cols = numeric_columns(listings, exclude=[KEY, PRICE_COL])
    return coerce_types(
        listings.select(KEY, *numeric_cols), dict.fromkeys(numeric_cols, "double")
    )


def _with_average_review_score(features: DataFrame) -> DataFrame:
    return features.withColumn(
        "average_review_score", row_mean(DETAIL_SCORE_COLS)
    ).drop(*DETAIL_SCORE_COLS)


def listing_features_overwrite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create a numeric feature table, then overwrite it with short-stay listings and their average review score.

    The six dropped score columns remain in the schema as nulls to avoid breaking downstream readers.
    """
    features = _select_numeric_features(read_raw_listings(spark, data_dir))
    path = Workspace(spark, "listing_features", output_dir).path("features")
    table = FeatureTable.create(
        features, path, [KEY], description="Numeric features of the listings"
    )
    table.overwrite(_with_average_review_score(filter_short_stays(features)))
    return table.read()


def listing_lookup_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train two random forest price models via feature lookups and score listings by key with both.

    The second model is trained after the detailed review scores are replaced by their average.
    Each model is pinned to the table version it was trained on, so the overwrite does not affect the first.
    """
    workspace = Workspace(spark, "listing_lookups", output_dir)
    listings = load_model_dataset(spark, data_dir)
    labels = listings.select(KEY, SPLIT_COL, PRICE_COL)
    forest = RandomForestRegressor(
        numTrees=20, maxDepth=3, featureSubsetStrategy="all", seed=SEED
    )

    def train_and_save(table: FeatureTable, model_name: str) -> None:
        lookups = [FeatureLookup(table.path, version=table.latest.number)]
        save_model(
            spark,
            fit_with_feature_lookups(
                forest, filter_splits(labels, "train"), KEY, PRICE_COL, lookups
            ),
            workspace.path(model_name),
        )

    table = FeatureTable.create(
        _select_numeric_features(listings), workspace.path("features"), [KEY]
    )
    train_and_save(table, "model_1")
    table.overwrite(_with_average_review_score(table.read()))
    table.drop_features(*DETAIL_SCORE_COLS)
    train_and_save(table, "model_2")

    scored = labels
    for model_number in (1, 2):
        predictions = load_model(
            spark, workspace.path(f"model_{model_number}")
        ).transform(scored)
        scored = predictions.select(
            *scored.columns, F.col("prediction").alias(f"prediction_{model_number}")
        )
    return scored
