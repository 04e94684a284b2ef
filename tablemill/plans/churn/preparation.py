"""Cleaning and splitting the subscriber export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablemill.functions.hashing import SEED, TRAIN_TEST
from tablemill.operators import cleaning
from tablemill.operators.profiling import profile_missing_values
from tablemill.operators.splitting import (
    SPLIT_COL,
    class_distribution_by_split,
    write_splits,
    with_split,
    with_stratified_split,
)
from tablemill.plans.churn.accounts import (
    EXPORT_TYPES,
    KEY,
    TRAIN_VAL_TEST_RATIOS,
    read_accounts,
)
from tablemill.sources.catalog import Database
from tablemill.sources.files import read_csv_by_header, table_path
from tablemill.workspace import Workspace, materialize

SPARSE_COLUMN_THRESHOLD = 0.6
MIN_NON_NULL_FRACTION = 0.25
# String columns where "No" is not a meaningful fill value.
NO_DEFAULT_COLS = ["gender", "contract", "payment_method"]
MODEL_COLS = [
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
]


def churn_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values per account column, including placeholder strings, and flag sparse columns."""
    return profile_missing_values(
        read_accounts(spark, data_dir), sparse_share=SPARSE_COLUMN_THRESHOLD
    )


def account_table_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Register the accounts in the catalog, then compute and return column statistics for Spark's optimizer."""
    db = Database.of_job(Workspace(spark, "account_statistics", output_dir), database)
    db.register(
        "accounts",
        table_path(data_dir, "churn_accounts"),
        read_accounts(spark, data_dir).schema,
    )
    return db.analyze("accounts")


def _cast_export_columns(export: DataFrame) -> DataFrame:
    accounts = cleaning.normalize_nulls(export, exclude=[KEY])
    flag_exprs = {
        "senior_citizen": F.col("senior_citizen").eqNullSafe(1),
        "churn": F.col("churn").eqNullSafe("Yes"),
    }
    return cleaning.coerce_types(
        accounts, {"tenure": "bigint", "total_charges": "double"}
    ).withColumns(flag_exprs)


def prepare_account_export(
    spark: SparkSession,
    csv_dir: str,
    output_dir: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Clean the raw CSV export of accounts and write train and test tables.

    Drops, in order: rows with non-positive total charges, rare low-revenue payment methods, sparse columns and
    sparse rows. Null strings outside ``NO_DEFAULT_COLS`` are then filled with "No". The result has a fixed schema:
    dropped columns are returned as nulls and listed in ``dropped_columns``.
    """
    workspace = Workspace(spark, "prepared_accounts", output_dir)
    typed_export = materialize(
        _cast_export_columns(
            read_csv_by_header(spark, csv_dir, EXPORT_TYPES, multiLine=multi_line)
        )
    )
    accounts = cleaning.filter_by_range(
        typed_export, "total_charges", above=0, keep_null=True
    )
    accounts = cleaning.drop_rare_categories(
        accounts,
        "payment_method",
        "monthly_charges",
        rarest=2,
        max_share=0.2,
        max_mean=20,
    )
    dropped_cols = sorted(
        cleaning.find_sparse_columns(accounts, share=SPARSE_COLUMN_THRESHOLD)
    )
    accounts = cleaning.drop_sparse_rows(
        accounts.drop(*dropped_cols), MIN_NON_NULL_FRACTION
    )
    accounts = cleaning.fill_by_type(
        accounts, {StringType: "No"}, exclude=NO_DEFAULT_COLS
    )

    split_accounts = write_splits(
        with_split(accounts, KEY), TRAIN_TEST, workspace.store
    )
    workspace.report(
        "row_counts",
        {
            "before": typed_export.count(),
            "after": split_accounts.count(),
            "dropped_columns": dropped_cols,
        },
    )
    padded = split_accounts.withColumns(
        {
            name: F.lit(None).cast(typed_export.schema[name].dataType)
            for name in dropped_cols
        }
    )
    return padded.select(
        KEY,
        SPLIT_COL,
        *MODEL_COLS,
        F.lit(",".join(dropped_cols)).alias("dropped_columns"),
    )


def churn_split_shares(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accounts with a deterministic split and compare each split's gender distribution to the full dataset."""
    accounts = with_split(read_accounts(spark, data_dir), KEY, TRAIN_VAL_TEST_RATIOS)
    split_accounts = Workspace(spark, "account_split", output_dir).store(
        "accounts", accounts
    )
    return class_distribution_by_split(split_accounts, "gender").withColumnRenamed(
        "count", "accounts"
    )


def churn_stratified_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Split accounts 80/10/10, stratified by gender, and write each split's gender distribution for comparison."""
    workspace = Workspace(spark, "stratified_split", output_dir)
    accounts = read_accounts(spark, data_dir).select(KEY, "gender")
    split_accounts = workspace.store(
        "accounts",
        with_stratified_split(accounts, KEY, ["gender"], TRAIN_VAL_TEST_RATIOS, seed),
    )
    workspace.store(
        "class_shares", class_distribution_by_split(split_accounts, "gender")
    )
    return split_accounts
