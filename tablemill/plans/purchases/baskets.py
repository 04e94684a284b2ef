"""Market basket analysis: find products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null, join_with_commas
from tablemill.operators.baskets import (
    WINDOW_DAYS,
    collect_baskets,
    build_forward_baskets,
    build_incidence_matrix,
    add_lookahead_features,
)
from tablemill.operators.itemsets import (
    Itemsets,
    apply_rules,
    generate_association_rules,
    mine_frequent_itemsets,
    compute_item_support,
    label_rules,
)
from tablemill.operators.joins import range_join
from tablemill.operators.ordering import add_row_number
from tablemill.plans.purchases.columns import (
    CUSTOMER_COL,
    DATE_COL,
    PRODUCT_COL,
    PRODUCT_ATTRIBUTES,
    PRODUCT_KEY,
    QUANTITY_COL,
)
from tablemill.sources.files import export_report, read_table
from tablemill.workspace import Workspace, materialize

WINDOW_MIN_SUPPORT = 0.00000001
LIFETIME_MIN_SUPPORT = 0.001
MIN_CONFIDENCE = 0.4


def _build_window_baskets(spark: SparkSession, data_dir: str, days: int) -> DataFrame:
    visits = collect_baskets(
        read_table(spark, data_dir, "purchases"), [CUSTOMER_COL, DATE_COL], PRODUCT_COL
    )
    return build_forward_baskets(visits, CUSTOMER_COL, DATE_COL, days)


def _mine_window_itemsets(
    spark: SparkSession, data_dir: str, days: int, min_support: float
) -> Itemsets:
    return mine_frequent_itemsets(
        _build_window_baskets(spark, data_dir, days), min_support
    )


def _format_rule_itemsets(rules: DataFrame) -> DataFrame:
    return rules.withColumns(
        {
            col_name: join_with_commas(col_name)
            for col_name in ("antecedent", "consequent")
        }
    )


def customer_visits(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return one row per customer and day, with days since the previous visit and products in the lookahead window."""
    visits = collect_baskets(
        read_table(spark, data_dir, "purchases"),
        [CUSTOMER_COL, DATE_COL],
        PRODUCT_COL,
        QUANTITY_COL,
    )
    return add_lookahead_features(visits, CUSTOMER_COL, DATE_COL, days).select(
        CUSTOMER_COL,
        F.col(DATE_COL).alias("visit_date"),
        join_with_commas("items").alias("products"),
        "quantity",
        "gap_days",
        "is_recent",
        join_with_commas("items_ahead").alias("products_ahead"),
        "visits_ahead",
    )


def window_baskets(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return baskets starting at a customer's first visit or after an inactivity gap, with consecutive IDs."""
    baskets = add_row_number(
        _build_window_baskets(spark, data_dir, days),
        [CUSTOMER_COL, DATE_COL],
        "basket_id",
    )
    return baskets.select(
        CUSTOMER_COL,
        F.col(DATE_COL).alias("start_date"),
        "basket_id",
        join_with_commas("items").alias("products"),
        "item_count",
    )


def window_basket_visits(
    spark: SparkSession, data_dir: str, days: int = WINDOW_DAYS
) -> DataFrame:
    """Return the visits in each window basket, with their offset in days from the window start."""
    visits = materialize(
        collect_baskets(
            read_table(spark, data_dir, "purchases"),
            [CUSTOMER_COL, DATE_COL],
            PRODUCT_COL,
            QUANTITY_COL,
        )
    )
    window_starts = build_forward_baskets(visits, CUSTOMER_COL, DATE_COL, days).select(
        CUSTOMER_COL, F.col(DATE_COL).alias("start_date")
    )
    return range_join(
        window_starts, visits, [CUSTOMER_COL], "start_date", DATE_COL, days
    ).select(
        CUSTOMER_COL,
        "start_date",
        F.datediff(DATE_COL, "start_date").alias("days_later"),
        join_with_commas("items").alias("products"),
        "quantity",
    )


def window_itemsets(
    spark: SparkSession,
    data_dir: str,
    days: int = WINDOW_DAYS,
    min_support: float = WINDOW_MIN_SUPPORT,
) -> DataFrame:
    """Return the frequent itemsets of any size in the window baskets, with their support."""
    itemsets = _mine_window_itemsets(spark, data_dir, days, min_support).with_support()
    return itemsets.select(
        join_with_commas("items").alias("itemset"),
        F.size("items").alias("set_size"),
        "baskets",
        "support",
    )


def window_basket_rules(
    spark: SparkSession,
    data_dir: str,
    days: int = WINDOW_DAYS,
    min_support: float = WINDOW_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules for products that a customer buys within the same window basket."""
    return _format_rule_itemsets(
        generate_association_rules(
            _mine_window_itemsets(spark, data_dir, days, min_support), min_confidence
        )
    )


def lifetime_rules_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = LIFETIME_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules from full customer histories, add product labels and export the result as CSV.

    A label concatenates a product's five attributes with "|". It is null if any is null or the product is unknown.
    """
    baskets = collect_baskets(
        read_table(spark, data_dir, "purchases"), [CUSTOMER_COL], PRODUCT_COL
    )
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets, min_support), min_confidence
    )
    label_expr = F.when(
        all_not_null(PRODUCT_ATTRIBUTES), F.concat_ws("|", *PRODUCT_ATTRIBUTES)
    )
    product_labels = read_table(spark, data_dir, "products").select(
        PRODUCT_KEY, label_expr
    )
    labelled_rules = label_rules(
        rules.select("antecedent", "consequent", "support", "confidence"),
        product_labels,
    )

    report = materialize(_format_rule_itemsets(labelled_rules))
    path = Workspace(spark, "lifetime_rules", output_dir).path("rules_report")
    export_report(report, path, [F.desc("confidence"), "antecedent", "consequent"])
    return report


def customer_cross_sell(
    spark: SparkSession,
    data_dir: str,
    min_support: float = LIFETIME_MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Recommend and rank products each customer has not bought, using rules mined from full customer histories."""
    baskets = collect_baskets(
        read_table(spark, data_dir, "purchases"), [CUSTOMER_COL], PRODUCT_COL
    )
    baskets = materialize(baskets.select(CUSTOMER_COL, "items"))
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets, min_support),
        min_confidence,
        single_consequent=True,
    )
    product_names = read_table(spark, data_dir, "products").select(
        F.col(PRODUCT_KEY).alias(PRODUCT_COL), "nombre_producto"
    )
    recommendations = (
        apply_rules(baskets, rules)
        .withColumnRenamed("item", PRODUCT_COL)
        .join(product_names, PRODUCT_COL, "left")
    )
    return recommendations.select(
        CUSTOMER_COL,
        PRODUCT_COL,
        "place",
        "confidence",
        "rule_count",
        "nombre_producto",
    )


def product_support_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_support: float = LIFETIME_MIN_SUPPORT,
) -> DataFrame:
    """Rank known products by support (the share of customers who ever bought them) and export the result as CSV."""
    support = compute_item_support(
        read_table(spark, data_dir, "purchases"), CUSTOMER_COL, PRODUCT_COL, min_support
    )
    products = read_table(spark, data_dir, "products").select(
        PRODUCT_KEY, *PRODUCT_ATTRIBUTES
    )
    matched_products = support.withColumnRenamed(PRODUCT_COL, PRODUCT_KEY).join(
        products, PRODUCT_KEY
    )
    report = add_row_number(matched_products, [F.desc("baskets"), PRODUCT_KEY]).select(
        PRODUCT_KEY, "place", "baskets", "support", *PRODUCT_ATTRIBUTES
    )
    export_report(
        report,
        Workspace(spark, "product_support", output_dir).path("support_report"),
        ["place"],
    )
    return report


def lifetime_basket_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sparse customer-product incidence matrix from full histories, with consecutive row and column indices."""
    matrix = build_incidence_matrix(
        read_table(spark, data_dir, "purchases"),
        CUSTOMER_COL,
        PRODUCT_COL,
        QUANTITY_COL,
    )
    return matrix.select(CUSTOMER_COL, "basket_id", "width", "positions", "quantity")


def brand_pair_rules(
    spark: SparkSession,
    data_dir: str,
    days: int = WINDOW_DAYS,
    min_support: float = 0.02,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine pairwise association rules between brands from dense window baskets of customer orders."""
    order_lines = (
        read_table(spark, data_dir, "lineitem")
        .join(
            read_table(spark, data_dir, "part"),
            F.col("l_partkey") == F.col("p_partkey"),
        )
        .join(
            read_table(spark, data_dir, "orders"),
            F.col("l_orderkey") == F.col("o_orderkey"),
        )
        .select("o_custkey", F.to_date("o_orderdate").alias("day"), "p_brand")
    )
    baskets = build_forward_baskets(
        collect_baskets(order_lines, ["o_custkey", "day"], "p_brand"),
        "o_custkey",
        "day",
        days,
    )
    rules = generate_association_rules(
        mine_frequent_itemsets(baskets, min_support, max_size=2), min_confidence
    )
    return _format_rule_itemsets(rules).drop("leverage", "conviction")
