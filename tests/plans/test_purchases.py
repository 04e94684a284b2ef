import math
from collections import Counter
from datetime import date
from pathlib import Path

import pandas as pd
from pyspark.sql import functions as F

from tablemill.features.tables import FeatureTable
from tablemill.plans import purchases
from tablemill.plans.purchases import sql
from tablemill.sources.files import read_table
from tests.support import assert_includes_columns, assert_rows, plan, rows

PURCHASE_SCHEMA = "fk_cliente bigint, fk_fecha_servicio date, fk_producto bigint, cantidad_producto int"


def _read_report(report_dir):
    return pd.concat(
        pd.read_csv(path) for path in sorted(Path(report_dir).glob("*.csv"))
    )


def test_support_report_is_exported_in_rank_order(spark, data_dir, out, as_if_large):
    result = purchases.product_support_report(spark, data_dir, out)
    report = _read_report(f"{out}/support_report")
    assert list(report.columns) == result.columns
    assert list(report.place) == list(range(1, result.count() + 1))


def test_rules_report_contains_all_rules(spark, data_dir, out):
    result = purchases.lifetime_rules_report(spark, data_dir, out, min_support=0.01)
    report = _read_report(f"{out}/rules_report")
    assert len(report) == result.count() > 0
    assert report.confidence.is_monotonic_decreasing


def test_basket_jobs_return_empty_without_valid_line_items(spark, tables):
    data_dir = tables(
        purchases=(
            PURCHASE_SCHEMA,
            [(None, date(2024, 1, 1), 1, 1), (1, date(2024, 1, 1), None, 1)],
        )
    )
    for job in (
        purchases.window_basket_rules,
        purchases.window_baskets,
        purchases.lifetime_basket_incidence,
    ):
        assert job(spark, data_dir).isEmpty()


def test_window_rules_ignore_duplicate_and_incomplete_line_items(
    spark, tables, as_if_large
):
    day = date(2024, 1, 1)
    line_items = [
        (1, day, 1, 1),
        (1, day, 2, None),
        (2, day, 1, 1),
        (3, day, 1, 1),
        (4, day, 3, 1),
        (4, day, 4, -1),
    ]
    incomplete_items = [(None, day, 1, 1), (2, None, 2, 1), (5, day, None, 1)]
    rules = purchases.window_basket_rules(
        spark, tables(purchases=(PURCHASE_SCHEMA, 2 * line_items + incomplete_items))
    )
    expected = [("2", "1", 1, 4 / 3), ("3", "4", 1, 4.0), ("4", "3", 1, 4.0)]
    assert_rows(rules.select("antecedent", "consequent", "baskets", "lift"), expected)


def test_cross_sell_ignores_duplicate_and_incomplete_line_items(spark, tables):
    baskets = {
        1: [1, 2, 3],
        2: [1, 2, 3, 8],
        3: [1, 2],
        4: [1, None],
        5: [9],
        6: [None],
        None: [1, 9],
    }
    line_items = [
        (customer, None, product, None)
        for customer, products in baskets.items()
        for product in products
    ]
    products = ("pk_producto bigint, nombre_producto string", [(2, "two")])
    recommendations = purchases.customer_cross_sell(
        spark,
        tables(purchases=(PURCHASE_SCHEMA, 2 * line_items), products=products),
        0.4,
    )
    assert_rows(
        recommendations,
        [(3, 3, 1, 2 / 3, 3, None), (4, 2, 1, 0.75, 1, "two"), (4, 3, 2, 0.5, 1, None)],
    )
    assert purchases.customer_cross_sell(
        spark, tables(purchases=(PURCHASE_SCHEMA, []))
    ).isEmpty()


def test_business_unit_purchases_use_partition_pruning(spark, tables):
    data_dir = tables(
        purchases=(
            PURCHASE_SCHEMA,
            [
                (1, None, 1, 2),
                (None, None, 1, None),
                (1, None, 2, 5),
                (1, None, None, 7),
            ],
        ),
        products=(
            "pk_producto bigint, unidad_negocio string, nombre_producto string",
            [(1, "a", None), (2, "b", "x")],
        ),
    )
    result = purchases.business_unit_purchases(spark, data_dir, units=["a"])
    assert "PartitionFilters: [isnotnull(fk_producto" in plan(result)
    assert_rows(result, [(1, "a", None, 2, 1, 2)])


def test_sample_is_deterministic_and_has_expected_size(spark, data_dir, duck):
    population = Counter(rows(duck("FROM purchases")))
    sample = Counter(rows(purchases.purchases_sample(spark, data_dir)))
    expected_size = population.total() / 1000
    assert sample <= population
    assert abs(sample.total() - expected_size) <= 5 * math.sqrt(expected_size) + 2
    assert sample == Counter(rows(purchases.purchases_sample(spark, data_dir)))


def test_compaction_preserves_rows_and_source(spark, data_dir, duck, tmp_path, out):
    source_dir = str(tmp_path / "small")
    purchases_df = read_table(spark, data_dir, "purchases")
    purchases_df.repartition(20).write.parquet(source_dir)
    max_rows_per_file = math.ceil(purchases_df.count() / 3)
    result = purchases.compact_purchases(
        spark, source_dir, out, rows_per_file=max_rows_per_file
    )
    assert_includes_columns(result, duck(sql.PRODUCT_TOTALS))
    [(num_files, largest_file_rows)] = rows(
        result.select("files_after", "largest_file_rows").distinct()
    )
    assert num_files == len(list(Path(out, "purchases").glob("*.parquet"))) <= 6
    assert largest_file_rows <= max_rows_per_file
    assert spark.read.parquet(source_dir).count() == purchases_df.count()


def test_daily_demand_model_outperforms_mean_baseline(spark, data_dir, duck, out):
    result = purchases.daily_feature_merge_scoring(spark, data_dir, out)
    assert_includes_columns(result, duck(sql.DAILY_COUNTS))
    train_mean = result.where("split = 'train'").agg(F.avg("lines")).first()[0]
    test = result.where("split = 'test'").toPandas()
    assert (test.prediction - test.lines).abs().mean() <= 0.8 * (
        train_mean - test.lines
    ).abs().mean()
    assert FeatureTable(spark, f"{out}/features").read(0).columns == [
        "service_date",
        "customers",
        "products",
    ]
