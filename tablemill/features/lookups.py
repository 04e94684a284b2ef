"""Key-based feature lookups shared by training and scoring."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.features.tables import FeatureTable
from tablemill.functions.columns import quote_name, require_columns
from tablemill.ml.persistence import saveable
from tablemill.ml.training import TrainingSet
from tablemill.operators.changes import as_of_join
from tablemill.operators.joins import prefilter_lookup_table
from tablemill.workspace import materialize


@saveable
@dataclass(frozen=True)
class FeatureLookup:
    """Left-joins columns from the feature table at ``path``. Unmatched rows get null features.

    ``features`` defaults to all features; any already in the input are skipped. ``keys`` names the input's join
    keys if they differ from the table's. If the table has a time column, ``time`` must name the input column to
    use for a point-in-time join. ``version`` pins the table version, and ``found`` names an output column that
    flags whether the row matched.
    """

    path: str
    features: list[str] | None = None
    keys: list[str] | None = None
    time: str | None = None
    version: int | None = None
    found: str | None = None

    def transform(self, df: DataFrame) -> DataFrame:
        table = FeatureTable(df.sparkSession, self.path).versions
        version = table.version(self.version)
        feature_df = table.read_segments(version, version.segments)
        table_keys = version.properties["keys"]
        time_column = version.properties["time"]
        if bool(time_column) != bool(self.time):
            raise ValueError(
                f"a lookup needs a time exactly when the table has one; {self.path} has {time_column}"
            )

        join_keys = self.keys or table_keys
        features = self.features or [
            name
            for name in feature_df.columns
            if name not in (*table_keys, time_column)
        ]
        require_columns(df, join_keys)
        require_columns(feature_df, features)
        columns = [
            F.col(table_key).alias(key)
            for table_key, key in zip(table_keys, join_keys, strict=True)
        ]
        columns += [F.col(name) for name in features if name not in df.columns]
        columns.append(F.lit(True).alias("_found"))
        if time_column:
            columns.append(F.col(time_column).alias("_since"))
        lookup_df = prefilter_lookup_table(
            feature_df.select(*columns), version.row_count, df, join_keys
        )
        if time_column:
            joined = as_of_join(df, lookup_df, join_keys, self.time, ["_since"]).drop(
                "_since"
            )
        else:
            joined = df.join(lookup_df, join_keys, "left")
        if self.found:
            joined = joined.withColumn(self.found, F.col("_found").isNotNull())
        return joined.drop("_found")


@saveable
@dataclass(frozen=True)
class SqlFunction:
    """A SQL UDF. Spark inlines its body, so a call costs no more than the expression itself."""

    name: str
    parameters: dict[str, str]
    returns: str
    body: str

    def register(self, spark: SparkSession) -> None:
        """Register the UDF as a temporary function in the session."""
        signature = ", ".join(
            f"{quote_name(name)} {data_type}"
            for name, data_type in self.parameters.items()
        )
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_name(self.name)}({signature}) "
            f"RETURNS {self.returns} RETURN {self.body}"
        )

    def call(self, bindings: dict[str, str]) -> Column:
        """Call the UDF on the bound columns. Unbound parameters default to the column of the same name."""
        return F.call_function(
            self.name, *(F.col(bindings.get(name, name)) for name in self.parameters)
        )


@saveable
@dataclass(frozen=True)
class OnDemandFeature:
    """A feature computed at request time from input and looked-up columns. It is never stored."""

    output: str
    function: SqlFunction
    bindings: dict[str, str] = field(default_factory=dict)

    def transform(self, df: DataFrame) -> DataFrame:
        self.function.register(df.sparkSession)
        return df.withColumn(self.output, self.function.call(self.bindings))


def assemble_features(
    df: DataFrame, steps: list[FeatureLookup | OnDemandFeature]
) -> DataFrame:
    """Apply lookups and on-demand features in order. With labelled rows this builds a training set."""
    for step in steps:
        df = step.transform(df)
    return df


@saveable
@dataclass(frozen=True)
class LookupModel:
    """A model packaged with the feature lookups used in training, so scoring only requires the lookup keys."""

    steps: list[FeatureLookup | OnDemandFeature]
    model: Any

    def transform(self, keys_df: DataFrame) -> DataFrame:
        return self.model.transform(assemble_features(keys_df, self.steps))


def fit_with_feature_lookups(
    estimator: Any,
    labels_df: DataFrame,
    key: str,
    label: str,
    steps: list[FeatureLookup | OnDemandFeature],
) -> LookupModel:
    """Fit an estimator using only the columns that ``steps`` add to ``labels_df``. The key is not a feature."""
    train_df = assemble_features(labels_df, steps)
    features = [name for name in train_df.columns if name not in labels_df.columns]
    return LookupModel(
        steps,
        TrainingSet.build(materialize(train_df), key, features, label).fit(estimator),
    )
