"""Baseline metrics for churn models, from simple rules and single-feature rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.parsing import parse_decimal
from tablemill.ml.metrics import classification_metrics, ranking_metrics
from tablemill.ml.scoring import RuleModel, apply_rules
from tablemill.operators.reshaping import unpivot_columns
from tablemill.plans.churn.accounts import has_churned, labelled, read_accounts

BASELINES = {
    "always_no": RuleModel("'No'"),
    "monthly_contract": RuleModel("IF(contract = 'Month-to-month', 'Yes', 'No')"),
}


def churn_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 per baseline rule and internet service."""
    predictions = apply_rules(
        labelled(read_accounts(spark, data_dir)), BASELINES, "predictor"
    )
    metrics = classification_metrics(
        predictions,
        has_churned(),
        F.col("prediction") == "Yes",
        by=["predictor", "internet_service"],
    )
    return metrics.withColumnsRenamed(
        {name: f"{name}_yes" for name in ("precision", "recall", "f1")}
    )


def churn_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC AUC and PR AUC for ranking by high monthly charges, short tenure or low total charges."""
    score_exprs = {
        "monthly_charges": F.col("monthly_charges"),
        "tenure": -F.col("tenure").cast("double"),
        "total_charges": -parse_decimal("total_charges"),
    }
    accounts = labelled(read_accounts(spark, data_dir)).withColumns(score_exprs)
    scored = unpivot_columns(
        accounts, list(score_exprs), "double", ["churn"], "score_name", "score"
    )
    return ranking_metrics(
        scored, has_churned(), "score", ["score_name"]
    ).withColumnRenamed("rows", "accounts")
