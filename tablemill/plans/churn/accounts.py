"""Shared schemas, readers and filters for subscriber accounts and their update feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null
from tablemill.operators.cleaning import coerce_types
from tablemill.sources.files import read_table

KEY = "customer_id"
CLASSES = ["No", "Yes"]
FEATURES = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]
TRAIN_VAL_TEST_RATIOS = {"train": 0.8, "validate": 0.1, "test": 0.1}

# Types of the non-string columns in the CSV export.
EXPORT_TYPES = {
    "senior_citizen": "int",
    "tenure": "int",
    "monthly_charges": "double",
    "observed_at": "timestamp_ntz",
}
UPDATE_SCHEMA = (
    "update_id bigint, customer_id string, changed_at timestamp_ntz, is_deleted boolean, "
    "tenure int, monthly_charges double, total_charges double, contract string"
)
# An account's latest update is chosen by event time, with ties broken by arrival order.
UPDATE_ORDER = ["changed_at", "update_id"]
UPDATED_FEATURES = ["tenure", "monthly_charges", "total_charges", "contract"]


def read_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "churn_accounts")


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_updates")


def read_valid_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read updates with a non-null account key and change timestamp."""
    return read_updates(spark, data_dir).filter(all_not_null([KEY, "changed_at"]))


def has_churned() -> Column:
    return F.col("churn") == "Yes"


def labelled(accounts: DataFrame) -> DataFrame:
    """Keep accounts whose ``churn`` is exactly "Yes" or "No" and add the 0/1 label column ``churned``."""
    return accounts.filter(F.col("churn").isin(CLASSES)).withColumn(
        "churned", has_churned().cast("int")
    )


def filter_complete_features(accounts: DataFrame) -> DataFrame:
    """Cast the four numeric features to double and drop accounts where any of them is null."""
    return coerce_types(accounts, dict.fromkeys(FEATURES, "double")).filter(
        all_not_null(FEATURES)
    )
