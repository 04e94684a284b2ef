"""Sales reports for online retail invoice lines. Lines without a parseable date get a null ``sale_date``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.parsing import parse_month_first_date
from tablemill.operators.joins import fits_broadcast
from tablemill.operators.ordering import add_row_number, top_k_per_group
from tablemill.operators.profiling import profile
from tablemill.operators.reshaping import pivot_table
from tablemill.sources.catalog import Database
from tablemill.sources.files import read_table
from tablemill.workspace import Workspace, materialize


def _with_sale_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_date", parse_month_first_date("invoice_date"))


def _read_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_sale_date(read_table(spark, data_dir, "retail_lines"))


def daily_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity sold per day, ranked from highest to lowest."""
    daily_totals = (
        _read_dated_lines(spark, data_dir)
        .groupBy("sale_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    return add_row_number(
        daily_totals, [F.desc_nulls_last("quantity"), F.asc_nulls_last("sale_date")]
    )


def sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date spine from the first sale to the last, with date parts and daily sales totals.

    Days without sales are zero-filled because models and charts need a continuous series. ``weekday`` is 0 for Monday.
    """
    daily_sales = _read_dated_lines(spark, data_dir).groupBy("sale_date")
    daily_sales = materialize(
        daily_sales.agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
        )
    )
    first_day, last_day = daily_sales.agg(
        F.min(F.unix_date("sale_date")), F.max(F.unix_date("sale_date"))
    ).first()
    epoch_days = (
        spark.range(0) if first_day is None else spark.range(first_day, last_day + 1)
    )
    calendar = epoch_days.select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("sale_date")
    ).withColumns(
        {
            "month": F.month("sale_date"),
            "day_of_month": F.dayofmonth("sale_date"),
            "weekday": F.weekday("sale_date"),
        }
    )
    return calendar.join(daily_sales, "sale_date", "left").fillna(
        0, ["lines", "quantity"]
    )


def revenue_at_list_prices(lines: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the daily line count and revenue for ``lines`` whose stock code is in ``prices``.

    If the price table is small enough, it is broadcast so the join does not shuffle the lines. Otherwise, lines are
    pre-aggregated by stock code and day to limit skew: even a hot key reaches the join as one row per day.
    """
    if fits_broadcast(prices):
        priced_sales = _with_sale_date(
            lines.join(F.broadcast(prices), "stock_code")
        ).withColumn("lines", F.lit(1))
    else:
        daily_sales = _with_sale_date(lines).groupBy("stock_code", "sale_date")
        daily_sales = daily_sales.agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity")
        )
        priced_sales = daily_sales.join(prices.hint("merge"), "stock_code")
    revenue = F.col("quantity").cast("bigint") * F.col("list_price")
    return priced_sales.groupBy("sale_date").agg(
        F.sum("lines").alias("lines"), F.sum(revenue).alias("revenue")
    )


def cheap_item_revenue(
    spark: SparkSession, data_dir: str, price_threshold: int = 10
) -> DataFrame:
    """Return daily revenue for the small subset of products with a list price below ``price_threshold``."""
    prices = read_table(spark, data_dir, "stock_prices").filter(
        F.col("list_price") < price_threshold
    )
    return revenue_at_list_prices(read_table(spark, data_dir, "retail_lines"), prices)


def skewed_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue at list prices for all products, handling data skew from one hot stock code."""
    prices = read_table(spark, data_dir, "stock_prices")
    return revenue_at_list_prices(read_table(spark, data_dir, "retail_lines"), prices)


def monthly_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    k: int = 3,
) -> DataFrame:
    """Save each month's top ``k`` products by quantity to a catalog table partitioned by month."""
    month = (F.year("sale_date") * 100 + F.month("sale_date")).alias("invoice_month")
    lines = _read_dated_lines(spark, data_dir).select(month, "stock_code", "quantity")
    monthly_totals = (
        lines.groupBy("invoice_month", "stock_code")
        .agg(F.sum("quantity").alias("quantity"))
        .dropna()
    )
    top_products = top_k_per_group(
        monthly_totals, ["invoice_month"], [F.desc("quantity"), "stock_code"], k
    )
    db = Database.of_job(Workspace(spark, "monthly_top_products", output_dir), database)
    top_products = top_products.select(
        "invoice_month", "place", "stock_code", "quantity"
    )
    return db.save("top_products", top_products, partition_by=["invoice_month"])


def country_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quantity by country and year, with months pivoted into columns ``m01`` to ``m12``."""
    daily_totals = (
        _read_dated_lines(spark, data_dir)
        .groupBy("country", "sale_date")
        .agg(F.sum("quantity").alias("quantity"))
    )
    with_date_parts = daily_totals.dropna(subset="sale_date").withColumns(
        {"invoice_year": F.year("sale_date"), "month": F.month("sale_date")}
    )
    month_cols = {month: f"m{month:02d}" for month in range(1, 13)}
    return pivot_table(
        with_date_parts,
        ["country", "invoice_year"],
        "month",
        month_cols,
        F.sum("quantity"),
    )


def country_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's invoiced and credited amounts and its share of total net revenue."""
    return spark.sql(
        """
        WITH priced AS (
            SELECT * EXCEPT (quantity, unit_price), quantity * unit_price AS amount,
                   coalesce(startswith(invoice_no, :credit_prefix), false) AS is_credit
            FROM {lines}
        ),
        countries AS (
            SELECT country, coalesce(sum(amount) FILTER (WHERE NOT is_credit), 0) AS invoiced,
                   coalesce(sum(-amount) FILTER (WHERE is_credit), 0) AS credited
            FROM priced GROUP BY country
        )
        SELECT *, try_divide(invoiced - credited, (SELECT sum(invoiced - credited) FROM countries)) AS net_share
        FROM countries
        """,
        args={"credit_prefix": "C"},
        lines=read_table(spark, data_dir, "retail_lines"),
    )


def lapsed_buyers(
    spark: SparkSession, data_dir: str, since_year: int = 2024
) -> DataFrame:
    """Return customers whose latest dated invoice line is before ``since_year``."""
    lines = _read_dated_lines(spark, data_dir).filter(F.col("customer_id").isNotNull())
    activity = materialize(
        lines.select(
            "customer_id", (F.year("sale_date") >= since_year).alias("is_recent")
        ).distinct()
    )
    past_buyers, recent_buyers = (
        activity.filter(F.col("is_recent") == flag).select("customer_id")
        for flag in (False, True)
    )
    return past_buyers.subtract(recent_buyers)


def retail_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each invoice line column: type, null count, estimated distinct count, range and most frequent value."""
    return profile(read_table(spark, data_dir, "retail_lines")).withColumnRenamed(
        "distinct_count", "distinct_estimate"
    )
