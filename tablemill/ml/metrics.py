"""Model evaluation metrics as DataFrame aggregations: several metrics per pass, overall or per group."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import ColumnOrName, to_column, has_multiple_values
from tablemill.functions.shares import ratio_or_zero
from tablemill.operators.ordering import add_running_totals


def metrics_to_dict(
    metrics_df: DataFrame, *names: str, prefix: str = ""
) -> dict[str, float | None]:
    """Collect the named columns (all by default) of a single-row metrics DataFrame into a dict."""
    [row] = (metrics_df.select(*names) if names else metrics_df).collect()
    return {prefix + name: value for name, value in row.asDict().items()}


def regression_metrics(
    df: DataFrame,
    label: ColumnOrName,
    prediction: ColumnOrName = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Count labelled ``rows`` and compute ``rmse``, ``mse``, ``mae``, ``r2`` and ``explained_variance``.

    Metrics only cover rows with a prediction and match MLlib's evaluator definitions. Undefined metrics are null.
    """
    error = to_column(prediction).cast("double") - to_column(label).cast("double")
    actual, predicted = (
        F.when(error.isNotNull(), to_column(col)) for col in (label, prediction)
    )
    mse = F.avg(error * error)
    return df.groupBy(*by).agg(
        F.count(label).alias("rows"),
        F.sqrt(mse).alias("rmse"),
        mse.alias("mse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            has_multiple_values(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
        (F.var_pop(predicted) + F.avg(error) ** 2).alias("explained_variance"),
    )


def classification_metrics(
    df: DataFrame, actual: Column, predicted: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn``, ``accuracy``, and positive-class ``precision``, ``recall`` and ``f1``.

    ``actual`` and ``predicted`` are boolean columns, true for the positive class. Ratios with a zero denominator are 0.
    """
    tp, fp, fn, tn = map(F.col, ("tp", "fp", "fn", "tn"))
    counts_df = df.groupBy(*by).agg(
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
        F.count_if(~actual & ~predicted).alias("tn"),
    )
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, classes: Sequence
) -> DataFrame:
    """Return the ``count`` for every pair of ``actual`` and ``predicted`` classes, including zero counts."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.count_if(
                (F.col(label) == actual) & (F.col(prediction) == predicted)
            ).alias("count"),
        )
        for actual, predicted in product(classes, repeat=2)
    ]
    return df.agg(F.array(*cells).alias("cells")).select(F.inline("cells"))


def ranking_metrics(
    df: DataFrame, is_positive: Column, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``roc_area`` and ``pr_area`` over scored ``rows``. Areas are null unless both classes occur.

    Every distinct score is a threshold. The precision-recall curve starts at the first point's precision.
    """
    is_scored = F.col(score).isNotNull()
    thresholds_df = df.groupBy(*by, score).agg(
        F.count_if(is_scored & is_positive).alias("hits"),
        F.count_if(is_scored & ~is_positive).alias("misses"),
    )
    curve_df = add_running_totals(
        thresholds_df, by, [F.desc(score)], ["hits", "misses"]
    )
    delta_tp, delta_fp, tp, fp = map(
        F.col, ("hits", "misses", "hits_so_far", "misses_so_far")
    )
    precision = F.try_divide(tp, tp + fp)
    prev_precision = F.coalesce(
        F.try_divide(tp - delta_tp, tp + fp - delta_tp - delta_fp), precision
    )
    total_positives = F.when(
        (F.col("hits_total") > 0) & (F.col("misses_total") > 0), F.col("hits_total")
    )
    return curve_df.groupBy(*by).agg(
        F.sum(delta_tp + delta_fp).alias("rows"),
        F.sum(
            F.try_divide(delta_fp, "misses_total")
            * (tp - delta_tp / 2)
            / total_positives
        ).alias("roc_area"),
        F.sum(delta_tp / total_positives * (precision + prev_precision) / 2).alias(
            "pr_area"
        ),
    )
