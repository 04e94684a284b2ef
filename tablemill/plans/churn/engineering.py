"""Feature engineering for subscriber accounts."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.transforms import CategoryEmbedding, Chain, Imputer, Scaler
from tablemill.functions.bins import bin_label, bin_index, one_hot, ordinal_code
from tablemill.ml.design import FeatureEncoder
from tablemill.ml.persistence import load_model, save_model
from tablemill.operators.cleaning import coerce_types, normalize_nulls
from tablemill.operators.encoding import apply_ordinal_encoding, fit_ordinal_encoding
from tablemill.operators.splitting import SPLIT_COL, filter_splits, with_split
from tablemill.plans.churn.accounts import (
    FEATURES,
    KEY,
    labelled,
    read_accounts,
    filter_complete_features,
)
from tablemill.sources.catalog import Database, write_files
from tablemill.workspace import Workspace, materialize

CONTRACTS = ["Month-to-month", "One year", "Two year"]
TENURE_EDGES = [0, 24, 48, math.inf]
TENURE_LABELS = ["<2y", "2-4y", ">4y"]
SCALED_COLS = ["senior", "tenure", "total_charges"]
EMBEDDING_COLS = [
    "gender",
    "partner",
    "internet_service",
    "contract",
    "paperless_billing",
    "payment_method",
]


def churn_category_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alphabetical, ordinal, frequency-ranked and one-hot encodings, plus tenure bins, for each account."""
    accounts = normalize_nulls(read_accounts(spark, data_dir), exclude=[KEY])
    payment_codes = fit_ordinal_encoding(accounts, "payment_method", by_frequency=True)
    num_methods = payment_codes.count()
    encoded = apply_ordinal_encoding(
        accounts, fit_ordinal_encoding(accounts, "contract"), "contract_alpha"
    )
    encoded = apply_ordinal_encoding(
        encoded, payment_codes, "payment_code", unknown=num_methods
    )
    tenure_bin = bin_index("tenure", TENURE_EDGES)
    return encoded.select(
        KEY,
        "contract_alpha",
        ordinal_code("contract", CONTRACTS).alias("contract_ordinal"),
        "payment_code",
        one_hot("payment_code", num_methods + 1).alias("payment_one_hot"),
        tenure_bin.alias("tenure_bin"),
        bin_label(tenure_bin, TENURE_LABELS).alias("tenure_label"),
    )


def churn_robust_scale_mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale monthly charges by the IQR and impute payment methods with the mode, both fitted on the train split."""
    accounts = with_split(
        normalize_nulls(read_accounts(spark, data_dir), exclude=[KEY]), KEY
    )
    train_df = filter_splits(accounts, "train")
    pipeline = Chain(
        [
            Scaler.robust(train_df, ["monthly_charges"]),
            Imputer.fit(train_df, ["payment_method"], "mode"),
        ]
    )
    return pipeline.transform(
        accounts.withColumn("was_missing", F.col("payment_method").isNull())
    ).select(
        KEY,
        SPLIT_COL,
        F.col("monthly_charges_scaled").alias("monthly_scaled"),
        F.col("payment_method").alias("payment_filled"),
        "was_missing",
    )


def churn_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a dense vector per account: three imputed, scaled numeric features followed by a category embedding.

    The transform is fitted on the train split, saved, then reloaded and applied to all accounts.
    """
    accounts = read_accounts(spark, data_dir).withColumn(
        "senior", F.col("senior_citizen").eqNullSafe(1)
    )
    accounts = coerce_types(
        accounts.select(KEY, *SCALED_COLS, *EMBEDDING_COLS),
        dict.fromkeys(SCALED_COLS, "double"),
    )
    accounts = materialize(with_split(accounts, KEY))
    train_df = filter_splits(accounts, "train")
    imputer = Imputer.fit(train_df, SCALED_COLS, "mean")
    scaler = Scaler.standard(imputer.transform(train_df), SCALED_COLS)
    path = Workspace(spark, "account_vectors", output_dir).path("transform")
    save_model(
        spark,
        Chain(
            [
                imputer,
                scaler,
                CategoryEmbedding.fit(train_df, EMBEDDING_COLS, "embedding"),
            ]
        ),
        path,
    )

    scaled_cols = [f"{name}_scaled" for name in SCALED_COLS]
    features = F.concat(F.array(*scaled_cols), "embedding").alias("features")
    return (
        load_model(spark, path)
        .transform(accounts)
        .select(KEY, SPLIT_COL, *scaled_cols, features)
    )


def churn_libsvm_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Export training data as LIBSVM for external ML tools, read it back and return per-class feature means."""
    workspace = Workspace(spark, "churn_libsvm", output_dir)
    accounts = filter_complete_features(labelled(read_accounts(spark, data_dir)))
    vectors = FeatureEncoder(FEATURES, {}).vectorize(accounts, one_hot=False)
    examples = vectors.select(
        F.col("churned").cast("double").alias("label"), "features"
    )
    write_files(examples, workspace.path("examples"), "libsvm")
    # LIBSVM is a sparse format, so the table schema must specify the vector size.
    schema = examples.withMetadata("features", {"numFeatures": len(FEATURES)}).schema
    exported = Database.of_job(workspace, database).register(
        "examples", workspace.path("examples"), schema, "libsvm"
    )
    mean_exprs = (
        F.avg(vector_to_array("features")[i]).alias(name)
        for i, name in enumerate(FEATURES)
    )
    return exported.groupBy(F.col("label").cast("int").alias("churned")).agg(
        F.count("*").alias("accounts"), *mean_exprs
    )
