"""Feature table and regression model for daily demand."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.lookups import FeatureLookup, fit_with_feature_lookups
from tablemill.features.tables import FeatureTable
from tablemill.functions.hashing import SEED
from tablemill.ml.persistence import load_model, save_model
from tablemill.operators.splitting import filter_splits, with_split
from tablemill.plans.purchases.columns import CUSTOMER_COL, DATE_COL, PRODUCT_COL
from tablemill.sources.files import read_table
from tablemill.workspace import Workspace, materialize

SERVICE_DATE_COL = "service_date"


def daily_feature_merge_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the daily purchase line count from a feature table built in two steps.

    Daily customer and product counts are written first, then calendar features are merged in. A random forest
    is trained with feature lookups, saved and reloaded. At scoring time, it looks up all features by date.
    """
    workspace = Workspace(spark, "daily_demand", output_dir)
    purchases = read_table(spark, data_dir, "purchases").filter(
        F.col(DATE_COL).isNotNull()
    )
    daily_counts = materialize(
        purchases.groupBy(F.col(DATE_COL).alias(SERVICE_DATE_COL)).agg(
            F.count_distinct(CUSTOMER_COL).alias("customers"),
            F.count_distinct(PRODUCT_COL).alias("products"),
            F.count("*").alias("lines"),
        )
    )
    feature_table = FeatureTable.create(
        daily_counts.drop("lines"),
        workspace.path("features"),
        [SERVICE_DATE_COL],
        description="Activity per day",
    )
    feature_table.merge(
        daily_counts.select(
            SERVICE_DATE_COL,
            F.month(SERVICE_DATE_COL).alias("month_number"),
            F.dayofmonth(SERVICE_DATE_COL).alias("day_of_month"),
        )
    )

    labels = with_split(
        daily_counts.select(SERVICE_DATE_COL, "lines"), SERVICE_DATE_COL
    )
    regressor = RandomForestRegressor(
        numTrees=20, maxDepth=3, featureSubsetStrategy="all", seed=SEED
    )
    model = fit_with_feature_lookups(
        regressor,
        filter_splits(labels, "train"),
        SERVICE_DATE_COL,
        "lines",
        [FeatureLookup(feature_table.path)],
    )
    save_model(spark, model, workspace.path("model"))
    predictions = load_model(spark, workspace.path("model")).transform(labels)
    return predictions.select(
        SERVICE_DATE_COL,
        "split",
        "customers",
        "products",
        "month_number",
        "day_of_month",
        "lines",
        "prediction",
    )
