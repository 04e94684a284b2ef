"""Maintenance jobs for the purchases table: reconciliation, partitioning, sampling and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import total
from tablemill.functions.hashing import SEED
from tablemill.operators.joins import prune_to_keys
from tablemill.operators.splitting import sample_rows
from tablemill.plans.purchases.columns import (
    CUSTOMER_COL,
    PRODUCT_COL,
    PRODUCT_KEY,
    QUANTITY_COL,
)
from tablemill.sources.files import read_table
from tablemill.sources.layout import ROWS_PER_FILE, compact_files, summarize_files
from tablemill.workspace import Workspace


def _aggregate_product_totals(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy(PRODUCT_COL).agg(
        F.count("*").alias("lines"),
        F.count_distinct(CUSTOMER_COL).alias("customers"),
        total(QUANTITY_COL).alias("quantity"),
    )


def product_key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product IDs that appear in only one of the ``purchases`` and ``products`` tables."""
    purchases = (
        read_table(spark, data_dir, "purchases")
        .select(F.col(PRODUCT_COL).alias("product_id"))
        .dropna()
    )
    line_counts = purchases.groupBy("product_id").agg(F.count("*").alias("lines"))
    product_keys = read_table(spark, data_dir, "products").select(
        PRODUCT_KEY, F.col(PRODUCT_KEY).alias("product_id")
    )
    mismatch_type = F.when(F.col(PRODUCT_KEY).isNull(), "unknown_product").when(
        F.col("lines").isNull(), "never_sold"
    )
    joined = line_counts.join(product_keys, "product_id", "full").select(
        "product_id", mismatch_type.alias("side"), "lines"
    )
    return joined.dropna(subset="side").fillna(0, "lines")


def business_unit_purchases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    units: Sequence[str] = ("Seguros", "Alquiler"),
) -> DataFrame:
    """Write purchases partitioned by product, then compute product totals for ``units`` using partition pruning."""
    workspace = Workspace(spark, "business_unit_purchases", output_dir)
    partitioned_purchases = workspace.store(
        "purchases_by_product", read_table(spark, data_dir, "purchases"), [PRODUCT_COL]
    )
    products = read_table(spark, data_dir, "products").filter(
        F.col("unidad_negocio").isin(*units)
    )
    totals = _aggregate_product_totals(
        prune_to_keys(partitioned_purchases, PRODUCT_COL, products.select(PRODUCT_KEY))
    )
    product_details = products.select(PRODUCT_KEY, "unidad_negocio", "nombre_producto")
    return product_details.join(
        totals.withColumnRenamed(PRODUCT_COL, PRODUCT_KEY), PRODUCT_KEY
    )


def purchases_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.001, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample for exploring the purchases table, which has no primary key."""
    return sample_rows(read_table(spark, data_dir, "purchases"), fraction, seed=seed)


def compact_purchases(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Compact small purchase files into a new directory and return per-product totals to validate the output."""
    target_path = Workspace(spark, "compact_purchases", output_dir).path("purchases")
    compacted = compact_files(
        spark.read.parquet(source_dir), target_path, rows_per_file
    )
    file_count, max_file_rows = (
        summarize_files(compacted).agg(F.count("*"), F.max("file_rows")).first()
    )
    return _aggregate_product_totals(compacted).withColumns(
        {
            "files_after": F.lit(file_count).cast("bigint"),
            "largest_file_rows": F.lit(max_file_rows).cast("bigint"),
        }
    )
