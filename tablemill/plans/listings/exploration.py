"""Exploratory analysis of the rental listings for price modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.hashing import assign_split
from tablemill.functions.parsing import parse_currency
from tablemill.operators import profiling
from tablemill.operators.encoding import apply_target_encoding, fit_target_encoding
from tablemill.operators.quantiles import QUARTILES, group_quantiles
from tablemill.operators.splitting import SPLIT_COL, filter_splits, with_split
from tablemill.plans.listings.columns import (
    DETAIL_SCORE_COLS,
    KEY,
    NEIGHBOURHOOD_COL,
    NUMERIC_COLS,
    PRICE_COL,
    CATEGORICAL_COLS,
)
from tablemill.plans.listings.preparation import (
    priced,
    read_raw_listings,
    filter_short_stays,
)
from tablemill.workspace import ensure_min_partitions

# Nightly price that corresponds to a weight of 1 on the heat map.
HEATMAP_MAX_PRICE = 600
COUNT_COLS = [
    "accommodates",
    "bathrooms",
    "bedrooms",
    "beds",
    "minimum_nights",
    "number_of_reviews",
]


def listings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, standard deviation, range and exact quartiles per numeric column, including outliers."""
    return profiling.summarize(
        read_raw_listings(spark, data_dir).withColumn(
            PRICE_COL, parse_currency(PRICE_COL)
        ),
        [PRICE_COL, *NUMERIC_COLS],
    )


def review_scores_side_by_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the six detailed review scores, transposed to one row per ``statistic`` and one column per score."""
    summary = profiling.summarize(read_raw_listings(spark, data_dir), DETAIL_SCORE_COLS)
    return (
        summary.transpose("column_name")
        .withColumnRenamed("key", "statistic")
        .select("statistic", *DETAIL_SCORE_COLS)
    )


def listing_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, to help find rare values and spelling variants."""
    counts = profiling.value_counts(
        read_raw_listings(spark, data_dir), CATEGORICAL_COLS
    )
    return counts.withColumnsRenamed({"value": "category", "count": "listings"})


def property_type_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the listing count and mean price per guest by property type, using the pandas API on Spark.

    All priced listings are counted, including those with a null type. The mean excludes listings without a positive
    guest count.
    """
    listings = priced(read_raw_listings(spark, data_dir)).select(
        KEY, "property_type", "accommodates", PRICE_COL
    )
    # Index by the key to avoid generating a default index.
    psdf = listings.pandas_api(index_col=KEY)
    psdf["per_guest"] = psdf[PRICE_COL] / psdf.accommodates.astype(float).where(
        psdf.accommodates > 0, None
    )
    by_type = psdf.groupby("property_type", dropna=False)
    summary = by_type.agg(
        listings=(PRICE_COL, "count"), price_per_guest=("per_guest", "mean")
    )
    return summary.to_spark(index_col="property_type")


def priciest_neighbourhoods(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the top ``k`` neighbourhoods by exact median price, with a five-number summary for box plots."""
    listings = priced(read_raw_listings(spark, data_dir)).withColumnRenamed(
        NEIGHBOURHOOD_COL, "neighbourhood"
    )
    with_neighbourhood = listings.where(F.col("neighbourhood").isNotNull())
    quantiles = group_quantiles(
        with_neighbourhood,
        ["neighbourhood"],
        PRICE_COL,
        {"minimum": 0, **QUARTILES, "maximum": 1},
    )
    return quantiles.orderBy(F.desc("median"), "neighbourhood").limit(k)


def log_price_histogram(
    spark: SparkSession, data_dir: str, bins: int = 100
) -> DataFrame:
    """Compute a histogram of log price, which is much less skewed than raw price."""
    counts = profiling.histogram(
        priced(read_raw_listings(spark, data_dir)), F.log(PRICE_COL), bins
    )
    return counts.withColumnRenamed("count", "listings")


def price_heat_grid(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 256
) -> DataFrame:
    """Compute the listing count, price-weighted density and mean price per grid cell for a heat map."""
    listings = priced(read_raw_listings(spark, data_dir))
    return profiling.grid_density(
        listings, "longitude", "latitude", PRICE_COL, cells_per_degree
    ).select(
        "cell_y",
        "cell_x",
        F.col("count").alias("listings"),
        (F.col("total") / HEATMAP_MAX_PRICE).alias("weight"),
        (F.col("total") / F.col("count")).alias("mean_price"),
    )


def listing_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric columns for priced short-stay listings, without imputation."""
    listings = filter_short_stays(priced(read_raw_listings(spark, data_dir))).select(
        PRICE_COL, *NUMERIC_COLS
    )
    return profiling.correlations(ensure_min_partitions(listings), listings.columns)


def price_predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each categorical or count column predicts price on its own.

    Unlike correlation, this also works for categorical columns.
    """
    listings = priced(read_raw_listings(spark, data_dir))
    return profiling.predictive_power(
        listings,
        [*CATEGORICAL_COLS, *COUNT_COLS],
        PRICE_COL,
        assign_split(KEY) == "train",
    )


def neighbourhood_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each listing's neighbourhood as that neighbourhood's mean price in the training split."""
    listings = with_split(priced(read_raw_listings(spark, data_dir)), KEY)
    encoding = fit_target_encoding(
        filter_splits(listings, "train"), NEIGHBOURHOOD_COL, PRICE_COL
    )
    return apply_target_encoding(listings, encoding).select(
        KEY, SPLIT_COL, "train_rows", "encoded"
    )
