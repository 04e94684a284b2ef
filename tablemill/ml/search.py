"""Hyperparameter search. Each fit is a distributed job, and several run concurrently on the cluster."""

from __future__ import annotations

import logging
import math
import random
import threading
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import product
from statistics import fmean
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.transforms import Chain
from tablemill.functions.hashing import SEED
from tablemill.ml.metrics import (
    classification_metrics,
    metrics_to_dict,
    ranking_metrics,
    regression_metrics,
)
from tablemill.ml.training import TrainingSet
from tablemill.sources.files import create_local_dataframe
from tablemill.sources.versioned import utc_now
from tablemill.workspace import run_in_parallel, materialize

log = logging.getLogger(__name__)

Params = dict[str, Any]
Metrics = dict[str, float | None]

PARALLEL_TRIALS = 4
_LATIN_HYPERCUBE_DRAWS = 20


def build_param_grid(space: Mapping[str, Sequence]) -> list[Params]:
    """Return every combination of parameter values in the search space."""
    return [dict(zip(space, values)) for values in product(*space.values())]


def sample_params(
    space: Mapping[str, Sequence], count: int, seed: int = SEED
) -> list[Params]:
    """Draw a Latin hypercube sample: split each parameter's values into ``count`` strata and sample each once.

    Duplicate parameter sets waste trials, so draw several candidates and keep the one with the fewest duplicates.
    """
    rng = random.Random(seed)

    def sample_indices(values: Sequence) -> list[int]:
        return [
            int((stratum + rng.random()) * len(values) / count)
            for stratum in rng.sample(range(count), count)
        ]

    candidates = [
        list(zip(*map(sample_indices, space.values())))
        for _ in range(_LATIN_HYPERCUBE_DRAWS)
    ]
    best = max(candidates, key=lambda candidate: len(set(candidate)))
    return [
        {name: values[index] for (name, values), index in zip(space.items(), point)}
        for point in best
    ]


@dataclass(frozen=True)
class Objective:
    """The metric to optimize, chosen from those that ``measure`` computes on scored validation rows."""

    metric: str
    maximize: bool
    measure: Callable[[DataFrame], Metrics]


def _evaluate_regression(scored: DataFrame) -> Metrics:
    return metrics_to_dict(
        regression_metrics(scored, "actual"), "rmse", "mse", "mae", "r2"
    )


def _evaluate_classification(scored: DataFrame) -> Metrics:
    metrics = classification_metrics(
        scored, F.col("actual") == 1, F.col("prediction") == 1
    )
    return metrics_to_dict(metrics, "accuracy", "precision", "recall", "f1")


def _evaluate_ranking(scored: DataFrame) -> Metrics:
    auc = metrics_to_dict(
        ranking_metrics(scored, F.col("actual") == 1, "probability"), "roc_area"
    )["roc_area"]
    # Round so that equal AUCs stay tied regardless of floating-point summation order.
    return {"roc_area": auc and round(auc, 12)}


MINIMIZE_RMSE = Objective("rmse", False, _evaluate_regression)
MAXIMIZE_R2 = Objective("r2", True, _evaluate_regression)
REGRESSION_OBJECTIVES = {
    name: Objective(name, name == "r2", _evaluate_regression)
    for name in ("r2", "mse", "rmse", "mae")
}
MAXIMIZE_ACCURACY = Objective("accuracy", True, _evaluate_classification)
MAXIMIZE_F1 = Objective("f1", True, _evaluate_classification)
MAXIMIZE_ROC_AUC = Objective("roc_area", True, _evaluate_ranking)


@dataclass
class Trial:
    """An evaluation of one parameter set, numbered from 1, with metrics averaged over the validation folds."""

    number: int
    params: Params
    status: str = "RUNNING"
    metrics: Metrics = field(default_factory=dict)
    start_time: datetime = field(default_factory=utc_now)
    end_time: datetime | None = None
    model: Any = None
    error: Exception | None = None


@dataclass(frozen=True)
class SearchResult:
    """All trials of a search, in the order of their parameter sets, and the final model."""

    goal: Objective
    trials: list[Trial]
    model: Any

    @property
    def best(self) -> Trial:
        return get_best_trial(self.trials, self.goal)

    def ranking(self, spark: SparkSession) -> DataFrame:
        """Return the trials with their rank (``place``) and objective ``score``, in the same schema for any search."""
        rows = [
            (
                rank,
                trial.number,
                trial.status,
                {name: str(value) for name, value in trial.params.items()},
                self.goal.metric,
                trial.metrics.get(self.goal.metric),
                trial.metrics,
            )
            for rank, trial in enumerate(rank_trials(self.trials, self.goal), 1)
        ]
        schema = (
            "place int, trial int, status string, params map<string,string>, "
            "metric string, score double, metrics map<string,double>"
        )
        return create_local_dataframe(spark, rows, schema).coalesce(1)

    def summary(
        self, spark: SparkSession, schema: str, **best_trial_values: Any
    ) -> DataFrame:
        """Return one typed row per trial.

        ``schema`` selects from ``trial``, ``is_best``, the parameters, ``cv_<metric>`` and ``best_trial_values``,
        which are populated only for the best trial.
        """
        best = self.best
        rows = [
            {
                "trial": trial.number,
                "is_best": trial is best,
                **trial.params,
                **{f"cv_{name}": value for name, value in trial.metrics.items()},
                **(best_trial_values if trial is best else {}),
            }
            for trial in self.trials
        ]
        return create_local_dataframe(spark, rows, schema)


def _loss(trial: Trial, objective: Objective) -> float:
    score = trial.metrics.get(objective.metric)
    if score is None or math.isnan(score):
        return math.inf
    return -score if objective.maximize else score


def rank_trials(trials: Iterable[Trial], objective: Objective) -> list[Trial]:
    """Sort trials from best to worst, breaking ties by trial number and placing failed trials last."""
    return sorted(
        trials,
        key=lambda trial: (
            trial.status != "FINISHED",
            _loss(trial, objective),
            trial.number,
        ),
    )


def get_best_trial(trials: Iterable[Trial], objective: Objective) -> Trial:
    best = rank_trials(trials, objective)[0]
    if best.status != "FINISHED":
        raise RuntimeError("every trial failed") from best.error
    return best


def run_trials(
    spark: SparkSession,
    param_sets: Sequence[Params],
    evaluate_params: Callable[[Params], tuple[Metrics, Any]],
    parallelism: int = PARALLEL_TRIALS,
    time_limit: float = math.inf,
    required: int = 1,
    keep_going: bool = False,
) -> list[Trial]:
    """Run one trial per parameter set, calling ``evaluate_params`` to get its metrics and model.

    A failed trial aborts the search unless ``keep_going`` is set, in which case the failure is recorded. No trial
    starts after ``time_limit`` seconds, except for the first ``required`` trials.
    """
    deadline = time.monotonic() + time_limit
    has_failed = threading.Event()

    def run_trial(index: int) -> Trial | None:
        if has_failed.is_set() or index >= required and time.monotonic() >= deadline:
            return None
        trial = Trial(index + 1, param_sets[index])
        try:
            trial.metrics, trial.model = evaluate_params(trial.params)
            trial.status = "FINISHED"
        except Exception as error:
            if not keep_going:
                has_failed.set()
                raise RuntimeError(
                    f"trial {trial.number} with {trial.params} failed"
                ) from error
            log.warning(
                "trial %d with %s failed: %s", trial.number, trial.params, error
            )
            trial.status, trial.error = "FAILED", error
        trial.end_time = utc_now()
        return trial

    return [
        trial
        for trial in run_in_parallel(
            spark, run_trial, range(len(param_sets)), parallelism
        )
        if trial
    ]


def cross_validate(
    training: TrainingSet,
    make_estimator: Callable[[], Any],
    fold_filters: Sequence[Column],
    objective: Objective,
) -> list[Metrics]:
    """For each fold filter, fit a new estimator on the non-matching rows and evaluate it on the matching rows."""

    def evaluate_fold(in_fold: Column) -> Metrics:
        model = training.fit(make_estimator(), where=~in_fold)
        return objective.measure(model.score_vectors(training.rows.filter(in_fold)))

    return run_in_parallel(training.rows.sparkSession, evaluate_fold, fold_filters)


def tune(
    training: TrainingSet,
    make_estimator: Callable[..., Any],
    param_sets: Sequence[Params],
    fold_filters: Sequence[Column],
    objective: Objective,
    parallelism: int = PARALLEL_TRIALS,
) -> SearchResult:
    """Cross-validate ``make_estimator(**params)`` for each parameter set and refit the best on all of ``training``.

    ``fold_filters`` select validation rows from ``training.rows``: its ``folds``, or a single validation split.
    All trials use the same folds, and any failed fit aborts the search.
    """

    def evaluate_params(params: Params) -> tuple[Metrics, None]:
        return (
            _average_metrics(
                cross_validate(
                    training, lambda: make_estimator(**params), fold_filters, objective
                )
            ),
            None,
        )

    trials = run_trials(
        training.rows.sparkSession, param_sets, evaluate_params, parallelism
    )
    return SearchResult(
        objective,
        trials,
        training.fit(make_estimator(**get_best_trial(trials, objective).params)),
    )


def _average_metrics(fold_metrics: Sequence[Metrics]) -> Metrics:
    non_null = {
        name: [fold[name] for fold in fold_metrics if fold[name] is not None]
        for name in fold_metrics[0]
    }
    return {
        name: fmean(values) if values else None for name, values in non_null.items()
    }


@dataclass(frozen=True)
class FoldResult:
    """A fold's out-of-fold preprocessor and training set, preprocessed validation rows, and metrics by trial number."""

    preparation: Any
    training: TrainingSet
    held_out: DataFrame
    metrics: dict[int, Metrics] = field(default_factory=dict)


def tune_with_preprocessing(
    df: DataFrame,
    fit_preprocessor: Callable[[DataFrame], tuple[Any, TrainingSet]],
    label: str,
    make_estimator: Callable[..., Any],
    param_sets: Sequence[Params],
    fold_filters: Sequence[Column],
    objective: Objective,
) -> tuple[SearchResult, list[FoldResult]]:
    """Like ``tune``, but fit preprocessing per fold to prevent data leakage, e.g. through imputed values or categories.

    ``fit_preprocessor`` fits a transform on raw rows and returns it with their training set. It runs once per fold,
    and once more on all rows for the final model. Validation rows with unseen categories are not evaluated.
    """
    spark = df.sparkSession

    def prepare_fold(in_fold: Column) -> FoldResult:
        preprocessor, training = fit_preprocessor(df.filter(~in_fold))
        return FoldResult(
            preprocessor,
            training,
            materialize(preprocessor.transform(df.filter(in_fold))),
        )

    def evaluate_params(params: Params) -> tuple[Metrics, list[Metrics]]:
        def evaluate_fold(fold: FoldResult) -> Metrics:
            model = fold.training.fit(make_estimator(**params))
            return objective.measure(
                model.transform(
                    fold.held_out.filter(model.knows()).withColumn(
                        "actual", F.col(label)
                    )
                )
            )

        fold_metrics = run_in_parallel(spark, evaluate_fold, folds)
        return _average_metrics(fold_metrics), fold_metrics

    folds = run_in_parallel(spark, prepare_fold, fold_filters)
    trials = run_trials(spark, param_sets, evaluate_params)
    for trial in trials:
        fold_metrics, trial.model = trial.model, None
        for fold, metrics in zip(folds, fold_metrics):
            fold.metrics[trial.number] = metrics
    preprocessor, training = fit_preprocessor(df)
    return (
        SearchResult(
            objective,
            trials,
            Chain(
                [
                    preprocessor,
                    training.fit(
                        make_estimator(**get_best_trial(trials, objective).params)
                    ),
                ]
            ),
        ),
        folds,
    )
