"""Clean the raw rental export and build the input tables for the price models."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemill.features.transforms import Imputer
from tablemill.functions.columns import numeric_columns
from tablemill.functions.hashing import TRAIN_TEST
from tablemill.functions.parsing import parse_currency
from tablemill.operators.cleaning import (
    coerce_types,
    drop_sparse_rows,
    flag_missing,
    filter_by_range,
    normalize_nulls,
    find_sparse_columns,
)
from tablemill.operators.reshaping import unpivot_columns
from tablemill.operators.splitting import SPLIT_COL, write_splits, with_split
from tablemill.plans.listings.columns import (
    EXPORT_TYPES,
    IMPUTED_COLS,
    KEY,
    NUMERIC_COLS,
    PRICE_COL,
    CATEGORICAL_COLS,
)
from tablemill.sources.catalog import Database
from tablemill.sources.files import read_csv_by_header, read_table
from tablemill.workspace import Workspace, materialize

MAX_MINIMUM_NIGHTS = 365


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listings")


def priced(listings: DataFrame) -> DataFrame:
    """Parse the raw ``price`` column as a number and keep listings with a positive price."""
    return filter_by_range(
        listings.withColumn(PRICE_COL, parse_currency(PRICE_COL)), PRICE_COL, above=0
    )


def filter_short_stays(listings: DataFrame) -> DataFrame:
    """Keep listings with a minimum stay of one year or less."""
    return filter_by_range(listings, "minimum_nights", up_to=MAX_MINIMUM_NIGHTS)


def clean_raw_listings(listings: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to short stays with a valid price, cast numeric columns to double and convert empty strings to null.

    Missing values in ``IMPUTED_COLS`` are flagged and imputed with the exact median.
    """
    cleaned = filter_short_stays(priced(listings)).select(
        KEY, *CATEGORICAL_COLS, *NUMERIC_COLS, PRICE_COL, *keep
    )
    cleaned = materialize(
        coerce_types(
            normalize_nulls(cleaned, [""], keep), dict.fromkeys(NUMERIC_COLS, "double")
        )
    )
    return Imputer.fit(cleaned, IMPUTED_COLS, "median").transform(
        flag_missing(cleaned, IMPUTED_COLS)
    )


def load_model_dataset(
    spark: SparkSession, data_dir: str, ratios: Mapping[str, float] = TRAIN_TEST
) -> DataFrame:
    """Load the price models' shared input: cleaned listings with a ``split`` column and incomplete rows dropped."""
    return drop_sparse_rows(
        clean_raw_listings(
            with_split(read_raw_listings(spark, data_dir), KEY, ratios),
            keep=[SPLIT_COL],
        )
    )


def cleanse_listing_export(
    spark: SparkSession, csv_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the listings CSV export, which contains multiline summaries, and write the cleaned table."""
    raw_listings = read_csv_by_header(spark, csv_dir, EXPORT_TYPES)
    return Workspace(spark, "clean_listings", output_dir).store(
        "clean_listings", clean_raw_listings(raw_listings)
    )


def listings_numeric_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    null_threshold: int = 200,
) -> DataFrame:
    """Drop sparse columns and incomplete rows, then save the numeric columns as named train and test tables.

    The retained columns depend on the data, so the saved rows are returned in long format.
    """
    listings = read_raw_listings(spark, data_dir)
    listings = drop_sparse_rows(
        listings.drop(*find_sparse_columns(listings, nulls=null_threshold))
    )
    if PRICE_COL in listings.columns:
        listings = listings.withColumn(PRICE_COL, parse_currency(PRICE_COL))
    numeric_cols = numeric_columns(listings, exclude=[KEY])
    extract = coerce_types(
        listings.select(KEY, *numeric_cols), dict.fromkeys(numeric_cols, "double")
    )

    output_db = Database.of_job(
        Workspace(spark, "numeric_listings", output_dir), database
    )
    saved_splits = write_splits(with_split(extract, KEY), TRAIN_TEST, output_db.save)
    unpivoted = unpivot_columns(
        saved_splits, numeric_cols, "double", [KEY, SPLIT_COL], value="number"
    )
    return unpivoted.select(KEY, "column_name", SPLIT_COL, "number")
