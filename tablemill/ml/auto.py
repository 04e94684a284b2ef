"""AutoML: preprocess features by type, train several model families and select the best model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count, islice
from typing import Any

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import text_columns, to_column
from tablemill.functions.hashing import SEED
from tablemill.functions.parsing import parse_decimal, nullify_placeholders
from tablemill.ml.persistence import saveable
from tablemill.ml.search import (
    REGRESSION_OBJECTIVES,
    Objective,
    Metrics,
    SearchResult,
    Params,
    get_best_trial,
    run_trials,
)
from tablemill.ml.training import TrainingSet
from tablemill.operators.reshaping import stack_aggregates
from tablemill.workspace import run_in_parallel, materialize

TIME_LIMIT_SECONDS = 300
# Treat a string column as numeric if at least this fraction of its values parse. Unparsed values stay categorical.
_NUMERIC_RATIO_THRESHOLD = 0.95
_THRESHOLD_STEPS = 20

_REGRESSORS = {
    "linear": LinearRegression,
    "tree": DecisionTreeRegressor,
    "forest": RandomForestRegressor,
    "boosted": GBTRegressor,
}
_CLASSIFIERS = {
    "logistic": LogisticRegression,
    "tree": DecisionTreeClassifier,
    "forest": RandomForestClassifier,
}
_ONE_HOT_FAMILIES = {"linear", "logistic"}

# Every family appears once before any repeats, so even a short search covers them all.
REGRESSION_SETTINGS: list[Params] = [
    {
        "family": "boosted",
        "log_target": True,
        "maxIter": 20,
        "maxDepth": 4,
        "stepSize": 0.2,
    },
    {"family": "forest", "numTrees": 30, "maxDepth": 8, "minInstancesPerNode": 5},
    {"family": "linear", "regParam": 0.01},
    {"family": "tree", "maxDepth": 7, "minInstancesPerNode": 20},
    {"family": "linear", "log_target": True, "regParam": 0.001},
    {"family": "linear", "log_target": True, "regParam": 0.005, "elasticNetParam": 0.5},
    {"family": "tree", "maxDepth": 5, "minInstancesPerNode": 20},
]
CLASSIFICATION_SETTINGS: list[Params] = [
    {"family": "forest", "numTrees": 40, "maxDepth": 8, "minInstancesPerNode": 5},
    {"family": "logistic", "regParam": 0.01, "maxIter": 30},
    {"family": "tree", "maxDepth": 6, "minInstancesPerNode": 20},
    {"family": "logistic", "regParam": 0.01, "elasticNetParam": 0.5, "maxIter": 30},
    {"family": "tree", "maxDepth": 4, "minInstancesPerNode": 20},
]


def _generate_trial_settings(base_settings: Sequence[Params]) -> Iterator[Params]:
    """Yield the base settings, then distinct variants with weaker and stronger regularisation, indefinitely."""
    seen = []
    for step in count():
        factor = (1 + (step + 1) // 2) ** (1.5 if step % 2 else -1.5)
        for params in base_settings:
            if "regParam" in params:
                variant = params | {"regParam": round(params["regParam"] * factor, 9)}
            else:
                variant = params | {
                    "minInstancesPerNode": math.ceil(
                        params.get("minInstancesPerNode", 1) * factor
                    )
                }
            if variant not in seen:
                seen.append(variant)
                yield variant


def _clean_text(name: str) -> Column:
    return nullify_placeholders(F.trim(to_column(name)))


def _number(name: str, is_text: bool) -> Column:
    return (
        parse_decimal(name)
        if is_text
        else F.nanvl(to_column(name).cast("double"), F.lit(None))
    )


@saveable
@dataclass(frozen=True)
class AutoPreparation:
    """Converts numeric, boolean and string columns into model inputs, added as the columns listed in ``features``.

    ``numbers`` maps each numeric column, including those parsed from strings, to its training min, mean and max.
    Values are clipped to that range and nulls are imputed with the mean. A missing-value indicator is added if the
    training data had missing values. Each remaining string is its own category, even in a mostly numeric column.
    Columns with no training values are skipped.
    """

    numbers: dict[str, list[float]]
    parsed: list[str]
    flagged: list[str]
    categories: list[str]

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> AutoPreparation:
        string_cols = text_columns(train_df.select(*columns))

        def build_aggregates(name: str) -> dict[str, Column]:
            value = _number(name, name in string_cols)
            non_null_count = F.count(
                _clean_text(name) if name in string_cols else value
            )
            min_mean_max = F.array(F.min(value), F.avg(value), F.max(value))
            return {
                "rows": F.count("*"),
                "filled": non_null_count,
                "numbers": F.count(value),
                "span": min_mean_max,
            }

        column_stats = stack_aggregates(
            train_df, {name: build_aggregates(name) for name in columns}
        ).collect()
        numeric_stats = [
            row
            for row in column_stats
            if row.numbers >= _NUMERIC_RATIO_THRESHOLD * row.filled > 0
        ]
        numeric_ranges = {row.column_name: row.span for row in numeric_stats}
        cols_with_missing = [
            row.column_name for row in numeric_stats if row.numbers < row.rows
        ]
        cols_with_text = {
            row.column_name for row in column_stats if row.numbers < row.filled
        }
        parsed_cols, categorical_cols = (
            [name for name in string_cols if name in group]
            for group in (numeric_ranges, cols_with_text)
        )
        return cls(numeric_ranges, parsed_cols, cols_with_missing, categorical_cols)

    @property
    def features(self) -> list[str]:
        cols_by_suffix = {
            "filled": self.numbers,
            "missing": self.flagged,
            "category": self.categories,
        }
        return [
            f"_{name}_{suffix}"
            for suffix, names in cols_by_suffix.items()
            for name in names
        ]

    def transform(self, df: DataFrame) -> DataFrame:
        def impute_and_clip(name: str) -> Column:
            lower, mean, upper = map(F.lit, self.numbers[name])
            return F.least(
                F.greatest(F.coalesce(_number(name, name in self.parsed), mean), lower),
                upper,
            )

        def to_category(name: str) -> Column:
            text = (
                F.when(parse_decimal(name).isNull(), _clean_text(name))
                if name in self.parsed
                else _clean_text(name)
            )
            return F.coalesce(text, F.lit(""))

        feature_exprs = [
            *map(impute_and_clip, self.numbers),
            *(
                _number(name, name in self.parsed).isNull().cast("double")
                for name in self.flagged
            ),
            *map(to_category, self.categories),
        ]
        return df.withColumns(dict(zip(self.features, feature_exprs, strict=True)))


@saveable
@dataclass(frozen=True)
class AutoModel:
    """The selected model and its preprocessor. A classifier predicts 1 when the probability exceeds ``threshold``."""

    family: str
    preparation: AutoPreparation
    model: Any
    threshold: float | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        scored = self.model.transform(self.preparation.transform(df)).drop(
            *self.preparation.features
        )
        if self.threshold is None:
            return scored
        return scored.withColumn(
            "prediction", (F.col("probability") > self.threshold).cast("int")
        )


def auto_regress(
    train_df: DataFrame,
    validation_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    max_trials: int = 10,
    time_limit: float = TIME_LIMIT_SECONDS,
    metric: str = "r2",
) -> SearchResult:
    """Fit linear, tree, forest and boosted regressors and select the best by ``metric`` on ``validation_df``.

    ``metric`` is r2, mse, rmse or mae. Some trials log-transform the target if all its training values are positive.
    """
    if metric not in REGRESSION_OBJECTIVES:
        raise ValueError(
            f"the metric must be one of {list(REGRESSION_OBJECTIVES)}, not {metric!r}"
        )
    is_positive = train_df.filter(F.col(target) <= 0).isEmpty()
    settings = [
        {**params, "log_target": is_positive and "log_target" in params}
        for params in REGRESSION_SETTINGS
    ]
    settings = list(islice(_generate_trial_settings(settings), max_trials))
    return _run_search(
        train_df,
        validation_df,
        key,
        features,
        target,
        _REGRESSORS,
        settings,
        REGRESSION_OBJECTIVES[metric],
        time_limit,
    )


def auto_classify(
    train_df: DataFrame,
    validation_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    max_trials: int = 10,
    time_limit: float = TIME_LIMIT_SECONDS,
) -> SearchResult:
    """Fit logistic, tree and forest classifiers for a 0/1 target and select the best by F1 on ``validation_df``.

    Each trial is evaluated at its own best threshold, since 0.5 is rarely optimal for imbalanced classes.
    """
    objective = Objective("f1", True, _find_best_f1_threshold)
    settings = list(
        islice(_generate_trial_settings(CLASSIFICATION_SETTINGS), max_trials)
    )
    result = _run_search(
        train_df,
        validation_df,
        key,
        features,
        target,
        _CLASSIFIERS,
        settings,
        objective,
        time_limit,
    )
    return replace(
        result, model=replace(result.model, threshold=result.best.metrics["threshold"])
    )


def _find_best_f1_threshold(scored: DataFrame) -> Metrics:
    # A probability exceeds ``step / _THRESHOLD_STEPS`` exactly when its bucket is greater than ``step``.
    by_bucket = scored.groupBy(F.ceil(F.col("probability") * _THRESHOLD_STEPS))
    bucket_counts = by_bucket.agg(
        F.count("*"), F.count_if(F.col("actual") == 1)
    ).collect()
    total_positives = sum(positives for _, _, positives in bucket_counts)

    def compute_f1(step: int) -> float:
        above = [
            (size, positives)
            for bucket, size, positives in bucket_counts
            if bucket > step
        ]
        return (
            2
            * sum(positives for _, positives in above)
            / (sum(size for size, _ in above) + total_positives or 1)
        )

    best_step = max(
        range(1, _THRESHOLD_STEPS),
        key=lambda step: (compute_f1(step), -abs(step - _THRESHOLD_STEPS / 2)),
    )
    return {"f1": compute_f1(best_step), "threshold": best_step / _THRESHOLD_STEPS}


def _run_search(
    train_df: DataFrame,
    validation_df: DataFrame,
    key: str,
    features: Sequence[str],
    target: str,
    families: dict[str, Callable],
    settings: list[Params],
    objective: Objective,
    time_limit: float,
) -> SearchResult:
    spark = train_df.sparkSession
    train_df, validation_df = (
        df.filter(F.col(target).isNotNull()) for df in (train_df, validation_df)
    )
    preprocessor = AutoPreparation.fit(train_df, features)

    def preprocess(df: DataFrame) -> DataFrame:
        prepared_df = preprocessor.transform(df).select(
            key, F.col(target).alias("actual"), *preprocessor.features
        )
        return materialize(prepared_df)

    train_df, validation_df = run_in_parallel(
        spark, preprocess, [train_df, validation_df]
    )
    indexed_set, one_hot_set = run_in_parallel(
        spark,
        lambda one_hot: TrainingSet.build(
            train_df, key, preprocessor.features, "actual", one_hot
        ),
        [False, True],
    )

    def run_trial(trial_params: Params) -> tuple[Metrics, AutoModel]:
        params = dict(trial_params)
        family = params.pop("family")
        log_target = params.pop("log_target", False)
        estimator = families[family](**params)
        if estimator.hasParam("seed"):
            estimator.setSeed(SEED)
        training_set = one_hot_set if family in _ONE_HOT_FAMILIES else indexed_set
        model = (training_set.with_log_target() if log_target else training_set).fit(
            estimator
        )
        return objective.measure(model.transform(validation_df)), AutoModel(
            family, preprocessor, model
        )

    trials = run_trials(
        spark,
        settings,
        run_trial,
        time_limit=time_limit,
        required=len(families),
        keep_going=True,
    )
    finished_families = {
        trial.params["family"] for trial in trials if trial.status == "FINISHED"
    }
    for trial in trials:
        if trial.params["family"] not in finished_families:
            raise RuntimeError(
                f"no {trial.params['family']} model could be fitted"
            ) from trial.error
    return SearchResult(objective, trials, get_best_trial(trials, objective).model)
