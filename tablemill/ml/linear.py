"""Exact least squares from one pass over the rows.

A full set of category indicators is always collinear. MLlib then falls back to an iterative solver, so here
the rows are reduced to a small triangular factor, which is solved directly, by its minimum-norm solution.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import RFormula, RFormulaModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.bins import lookup_value, ordinal_code
from tablemill.functions.columns import (
    sum_columns,
    all_of,
    all_not_null,
    require_columns,
    text_columns,
    to_column,
    has_multiple_values,
)
from tablemill.ml.blocks import FactoredMoments, aggregate_moments
from tablemill.ml.design import FeatureEncoder
from tablemill.ml.persistence import saveable
from tablemill.operators.reshaping import unpivot_columns

# The factor grows with the square of the features. Wider problems go to MLlib's sparse iterative solver.
MAX_DIRECT_FEATURES = 1024
MAX_ITERATIONS = 10_000
# Its result is accepted only if the residuals' covariance with every feature, in standard units, is at most this.
GRADIENT_TOLERANCE = 1e-6


@saveable
@dataclass(frozen=True)
class LinearModel:
    """An intercept, a weight per number and an offset per category, scored as one column expression.

    With the ``link`` "log" the output is e to the sum, and with "logit" it is the logistic function of it.
    """

    intercept: float
    weights: dict[str, float]
    offsets: dict[str, dict[str, float]] = field(default_factory=dict)
    link: Literal["identity", "log", "logit"] = "identity"
    output: str = "prediction"

    def coefficients(self) -> dict[str, float]:
        """All terms by name; that of a category is ``column=value``."""
        terms = {"intercept": self.intercept, **self.weights}
        for name, by_value in self.offsets.items():
            terms.update(
                {f"{name}={value}": offset for value, offset in by_value.items()}
            )
        return terms

    def knows(self) -> Column:
        """Whether all texts of a row were seen in train."""
        return all_of(
            ordinal_code(name, list(seen)).isNotNull()
            for name, seen in self.offsets.items()
        )

    def linear_sum(self) -> Column:
        """The sum before the link; null when a feature is null or a text is unseen."""
        terms = [
            to_column(name).cast("double") * weight
            for name, weight in self.weights.items()
        ]
        for name, by_value in self.offsets.items():
            terms.append(lookup_value(name, by_value, "double"))
        return sum_columns([F.lit(self.intercept), *terms])

    def transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.weights, *self.offsets])
        value = self.linear_sum()
        outputs = {
            "identity": value,
            "log": F.exp(value),
            "logit": 1 / (1 + F.exp(-value)),
        }
        return df.withColumn(self.output, outputs[self.link])


def fit_least_squares(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    *,
    ridge: float = 0.0,
    log_target: bool = False,
    max_direct_features: int = MAX_DIRECT_FEATURES,
) -> LinearModel:
    """Minimise the summed squared errors plus ``ridge`` times the summed squared coefficients.

    Features are not scaled, the intercept is not penalised, and a constant feature gets 0. Rows with a null
    are left out. With ``log_target`` the logarithm of the label is fitted and predictions are raised again.
    """
    require_columns(train, [*features, label])
    train = train.withColumn(
        "_target", F.log(label) if log_target else F.col(label).cast("double")
    )
    train = train.filter(all_not_null([*features, "_target"]))
    encoder = FeatureEncoder.fit(train, features)
    if len(encoder.slots(one_hot=True)) <= max_direct_features:
        model = _solve_direct(
            _compute_design_moments(train, encoder, F.lit(0), groups=1)[0],
            encoder,
            ridge,
        )
    else:
        model = _solve_iteratively(train, encoder, ridge)
    if model is None:
        raise ValueError("there are no complete rows to fit on")
    return replace(model, link="log") if log_target else model


def cross_val_predict(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    fold: str,
    folds: int,
    max_direct_features: int = MAX_DIRECT_FEATURES,
) -> DataFrame:
    """Give each complete row the ``prediction`` of a least squares fit on all folds but its own.

    ``fold`` is a column of numbers from 0. Factors can be merged, so one pass serves all the direct fits.
    """
    rows = df.filter(all_not_null([*features, label]))
    encoder = FeatureEncoder.fit(rows, features)
    train = rows.withColumn("_target", F.col(label).cast("double"))
    if len(encoder.slots(one_hot=True)) <= max_direct_features:
        each = _compute_design_moments(train, encoder, F.col(fold), folds)
        models = [
            _solve_direct(
                reduce(operator.add, each[:at] + each[at + 1 :]), encoder, 0.0
            )
            for at in range(folds)
        ]
    else:
        models = [
            _solve_iteratively(train.filter(F.col(fold) != at), encoder, 0.0)
            for at in range(folds)
        ]
    predictions = [
        F.when(F.col(fold) == at, model.linear_sum())
        for at, model in enumerate(models)
        if model
    ]
    return rows.withColumn(
        "prediction", F.coalesce(*predictions, F.lit(None).cast("double"))
    )


@saveable
@dataclass(frozen=True)
class FormulaModel:
    """A linear model on the terms of an R-style formula. Rows with a null or an unseen text are left out."""

    formula: RFormulaModel
    linear: LinearModel

    @classmethod
    def fit(cls, train: DataFrame, formula: str) -> FormulaModel:
        # MLlib gathers the categories without a limit, so their number is checked first.
        FeatureEncoder.fit(train, text_columns(train))
        fitted = RFormula(
            formula=formula,
            featuresCol="_terms",
            labelCol="_label",
            handleInvalid="skip",
        ).fit(train)
        rows = fitted.transform(train)
        names = [
            f"_term_{at}"
            for at in range(rows.schema["_terms"].metadata["ml_attr"]["num_attrs"])
        ]
        return cls(
            fitted, fit_least_squares(_with_term_columns(rows, names), names, "_label")
        )

    def transform(self, df: DataFrame) -> DataFrame:
        scored = self.linear.transform(
            _with_term_columns(self.formula.transform(df), list(self.linear.weights))
        )
        return scored.drop("_terms", "_label", *self.linear.weights)


def _with_term_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    # As a generator the conversion is done once per row, not once per term.
    rows = rows.withColumn("_terms", F.explode(F.array(vector_to_array("_terms"))))
    return rows.withColumns(
        {name: F.col("_terms")[at] for at, name in enumerate(names)}
    )


def _compute_design_moments(
    rows: DataFrame, encoder: FeatureEncoder, group: Column, groups: int
) -> list[FactoredMoments]:
    """Per group, the moments of (numbers, indicators, target). Indicators are only expanded inside the task."""
    first_indicator = width = len(encoder.numbers)
    positions = []
    for name, values in encoder.categories.items():
        positions.append(ordinal_code(name, values, start=width).alias(name))
        width += len(values)

    def to_groups(batch: pa.RecordBatch) -> list[np.ndarray]:
        in_group, target, *columns = (column.to_numpy() for column in batch.columns)
        design = np.zeros((batch.num_rows, width + 1))
        design[:, -1] = target
        for at, numbers in enumerate(columns[:first_indicator]):
            design[:, at] = numbers
        for position in columns[first_indicator:]:
            design[np.arange(batch.num_rows), position] = 1.0
        return [design[in_group == number] for number in range(groups)]

    numbers = [to_column(name).cast("double") for name in ["_target", *encoder.numbers]]
    coded = rows.select(group.alias("_group"), *numbers, *positions)
    return aggregate_moments(coded, width + 1, to_groups, groups, FactoredMoments)


def _solve_direct(
    moments: FactoredMoments, encoder: FeatureEncoder, ridge: float
) -> LinearModel | None:
    return (
        _build_linear_model(encoder, *moments.least_squares(ridge)[:2])
        if moments.count
        else None
    )


def _solve_iteratively(
    train: DataFrame, encoder: FeatureEncoder, ridge: float
) -> LinearModel | None:
    train = train.withColumns(
        {name: to_column(name).cast("double") for name in encoder.numbers}
    )
    rows, deviation, *means = train.agg(
        F.count("*"), F.stddev("_target"), *map(F.avg, encoder.numbers)
    ).first()
    if not rows:
        return None
    # The solver stops early on a number whose mean dwarfs its deviation.
    centred = train.withColumns(
        {name: F.col(name) - mean for name, mean in zip(encoder.numbers, means)}
    )
    # MLlib's penalty applies to the mean loss on a standardised label.
    penalty = ridge * (deviation or 0) / rows
    learner = LinearRegression(
        labelCol="_target",
        regParam=penalty,
        standardization=False,
        solver="l-bfgs",
        tol=1e-15,
    )
    fitted = learner.setMaxIter(MAX_ITERATIONS).fit(
        encoder.vectorize(centred, one_hot=True)
    )
    coefficients = fitted.coefficients.toArray()
    slope = _max_abs_gradient(
        centred, _build_linear_model(encoder, fitted.intercept, coefficients), ridge
    )
    if deviation and not slope <= GRADIENT_TOLERANCE * deviation * rows**0.5:
        raise ArithmeticError(
            f"least squares did not converge in {fitted.summary.totalIterations} iterations"
        )
    return _build_linear_model(
        encoder, fitted.intercept - coefficients[: len(means)] @ means, coefficients
    )


def _max_abs_gradient(centred: DataFrame, model: LinearModel, ridge: float) -> float:
    """The largest component of the loss's gradient over all rows, with every feature at unit length."""
    rows = centred.withColumn("_residual", F.col("_target") - model.linear_sum())
    numbers = unpivot_columns(
        rows, list(model.weights), "double", ["_residual"]
    ).groupBy("column_name")
    numbers = numbers.agg(
        F.sum(F.col("value") * F.col("_residual")),
        F.when(has_multiple_values("value"), F.sum(F.pow("value", 2))),
    )
    texts = unpivot_columns(rows, list(model.offsets), "string", ["_residual"]).groupBy(
        "column_name", "value"
    )
    terms = [(model.weights[name], *sums) for name, *sums in numbers.collect()]
    for name, value, *sums in texts.agg(F.sum("_residual"), F.count("*")).collect():
        terms.append((model.offsets[name][value], *sums))
    return max(
        (
            abs(pull - ridge * weight) / square**0.5
            for weight, pull, square in terms
            if square
        ),
        default=0.0,
    )


def _build_linear_model(
    encoder: FeatureEncoder, intercept: float, coefficients: np.ndarray
) -> LinearModel:
    remaining = iter((coefficients + 0.0).tolist())
    weights = dict(zip(encoder.numbers, remaining))
    offsets = {
        name: dict(zip(values, remaining))
        for name, values in encoder.categories.items()
    }
    return LinearModel(float(intercept), weights, offsets)
