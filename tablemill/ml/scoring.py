"""Batch inference: external predictors, class labels, traffic splits and inference tables."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.bins import bin_label
from tablemill.functions.columns import require_columns, to_column
from tablemill.functions.hashing import assign_split
from tablemill.ml.persistence import saveable
from tablemill.operators.reshaping import union_all
from tablemill.sources import storage
from tablemill.sources.catalog import Database
from tablemill.sources.layout import ROWS_PER_FILE, cluster_by_keys
from tablemill.sources.versioned import VersionedTable

MAX_PREDICTOR_BYTES = 512 * 2**20
# Differs from the train/test split seed so that routing is independent of those splits.
ROUTING_SEED = 7


class Predictor(Protocol):
    """A scikit-learn-style single-node model that returns one prediction per row of a feature DataFrame."""

    def predict(self, features: pd.DataFrame) -> Sequence: ...


def save_predictor(
    spark: SparkSession,
    predictor: Predictor,
    features: Sequence[str],
    path: str,
    result_type: str = "double",
) -> None:
    """Pickle a predictor and save its signature: the ordered feature names and the SQL result type."""
    storage.write_bytes(
        spark, storage.join(path, "predictor.pickle"), cloudpickle.dumps(predictor)
    )
    signature = {"features": list(features), "result_type": result_type}
    storage.write_json(spark, storage.join(path, "signature.json"), signature)


def load_predictor_signature(spark: SparkSession, path: str) -> dict[str, Any]:
    return storage.read_json(spark, storage.join(path, "signature.json"))


def score_with_predictor(
    df: DataFrame, path: str, output_col: str = "prediction"
) -> DataFrame:
    """Score every row with a saved predictor, unpickled once per task. Rows with a null feature get a null result.

    Unpickling can execute arbitrary code, so only load from trusted paths.
    """
    spark = df.sparkSession
    pickle_path = storage.join(path, "predictor.pickle")
    signature = load_predictor_signature(spark, path)
    require_columns(df, signature["features"])
    if storage.size_in_bytes(spark, pickle_path) > MAX_PREDICTOR_BYTES:
        raise ValueError(
            f"{pickle_path} is over {MAX_PREDICTOR_BYTES} bytes, too large to load in every task"
        )
    broadcast_predictor = spark.sparkContext.broadcast(
        storage.read_bytes(spark, pickle_path)
    )

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        predictor = cloudpickle.loads(broadcast_predictor.value)
        for batch in batches:
            complete_rows = batch.dropna()
            predictions = (
                np.asarray(predictor.predict(complete_rows)).tolist()
                if len(complete_rows)
                else []
            )
            yield pd.Series(
                predictions, index=complete_rows.index, dtype=object
            ).reindex(batch.index)

    features = F.struct(*map(to_column, signature["features"]))
    return df.withColumn(
        output_col, F.pandas_udf(predict, signature["result_type"])(features)
    )


@saveable
@dataclass(frozen=True)
class RuleModel:
    """A rule-based model that computes ``prediction`` from a SQL expression."""

    expression: str

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.expr(self.expression))


def apply_rules(
    df: DataFrame, rules: Mapping[str, RuleModel], rule_col: str
) -> DataFrame:
    """Emit each row once per rule, in a single scan, with the rule name in ``rule_col`` and its ``prediction``."""
    predictions = (
        F.struct(
            F.lit(rule_name).alias(rule_col),
            F.expr(rule.expression).alias("prediction"),
        )
        for rule_name, rule in rules.items()
    )
    return df.select("*", F.inline(F.array(*predictions)))


@saveable
@dataclass(frozen=True)
class LabelledClassifier:
    """A classifier that outputs class labels, with one ``prob_<label>`` probability column per class."""

    model: Any
    labels: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        probability_cols = {
            "prob_"
            + re.sub(r"\W+", "_", label.lower()): F.coalesce(
                F.get("probabilities", index), F.lit(0.0)
            )
            for index, label in enumerate(self.labels)
        }
        output_cols = {
            **probability_cols,
            "prediction": bin_label("prediction", self.labels),
        }
        return self.model.transform(df).withColumns(output_cols).drop("probabilities")


@saveable
@dataclass(frozen=True)
class TrafficSplit:
    """Routes a share of the keys to each named model and records the model used in ``model_served``.

    Routing is deterministic: a key always goes to the same model, across runs and regardless of row order.
    """

    key: str
    models: dict[str, Any]
    shares: dict[str, float]
    seed: int = ROUTING_SEED

    def __post_init__(self):
        if self.models.keys() != self.shares.keys():
            raise ValueError(
                f"models {list(self.models)} and shares {list(self.shares)} must have the same names"
            )

    def transform(self, df: DataFrame) -> DataFrame:
        routed = df.withColumn(
            "model_served", assign_split(self.key, self.shares, self.seed)
        )
        return union_all(
            model.transform(routed.where(F.col("model_served") == name)).select(
                *routed.columns, "prediction"
            )
            for name, model in self.models.items()
        )


def prediction_counts(log_df: DataFrame) -> DataFrame:
    """Count rows by ``prediction`` and ``model_served``. Per-prediction subtotals have a null ``model_served``."""
    return log_df.groupingSets(
        [["prediction"], ["prediction", "model_served"]], "prediction", "model_served"
    ).count()


class InferenceTable(VersionedTable):
    """A table of inputs and predictions accumulated across scoring runs. Appends are atomic."""

    def optimize(
        self,
        cluster_by: Sequence[str],
        database: Database,
        table_name: str,
        rows_per_file: int = ROWS_PER_FILE,
    ) -> DataFrame:
        """Compact new rows into clustered files, register the table as ``table_name`` and return its statistics.

        Compaction is incremental: previously optimized segments with at least ``rows_per_file`` rows are skipped.
        """
        version = self.version()
        full_segments = {
            segment: count
            for segment, count in version.segments.items()
            if count >= rows_per_file
        }
        optimized = {
            segment: count
            for segment, count in full_segments.items()
            if segment.startswith("optimize")
        }
        if to_compact := [
            segment for segment in version.segments if segment not in optimized
        ]:
            clustered = cluster_by_keys(
                self.read_segments(version, to_compact),
                cluster_by,
                rows_per_file=rows_per_file,
            )
            version = self._replace(version, optimized, clustered, "optimize")
        database.register_folders(
            table_name, self.segment_path(""), version.segments, version.schema
        )
        return database.analyze(table_name).where(
            F.col("column_name").isin(version.schema.names)
        )
