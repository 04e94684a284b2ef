"""Feature transforms that are fitted once on training data, saved, and applied to any data without refitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Literal

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemill.functions.columns import to_column, total, has_multiple_values
from tablemill.functions.hashing import SEED
from tablemill.functions.parsing import nullify_placeholders
from tablemill.functions.text import words
from tablemill.ml.persistence import saveable
from tablemill.ml.training import num_training_partitions
from tablemill.operators.cleaning import fill_nulls
from tablemill.operators.ordering import top_k_per_group
from tablemill.operators.quantiles import column_quantiles
from tablemill.operators.reshaping import unpivot_columns

UNKNOWN_TOKEN = "unknown"
MAX_TOKENS = 1_000_000


@saveable
@dataclass(frozen=True)
class Chain:
    """Applies fitted transforms and models, including MLlib ones, in sequence."""

    stages: list[Any]

    def transform(self, df: DataFrame) -> DataFrame:
        for stage in self.stages:
            df = stage.transform(df)
        return df


@saveable
@dataclass(frozen=True)
class Imputer:
    """Fills nulls with a fitted value per column. Columns that were entirely null in training are not imputed."""

    values: dict[str, Any]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        strategy: Literal["mean", "median", "mode"],
    ) -> Imputer:
        """Compute the mean, the exact lower median, or the mode for strings (ties go to the lowest value)."""
        if strategy == "mean":
            # Use a constant column's value directly, so floating-point error cannot make it non-constant.
            means = (
                F.when(has_multiple_values(name), F.avg(name)).otherwise(F.min(name))
                for name in columns
            )
            return cls(dict(zip(columns, train_df.agg(*means).first())))
        if strategy == "median":
            return cls(
                dict(column_quantiles(train_df, columns, {"median": 0.5}).collect())
            )
        if strategy == "mode":
            counts = (
                unpivot_columns(train_df, columns, "string")
                .dropna()
                .groupBy("column_name", "value")
                .count()
            )
            modes = top_k_per_group(
                counts, ["column_name"], [F.desc("count"), "value"], 1
            )
            return cls(dict(modes.select("column_name", "value").collect()))
        raise ValueError(f"unknown strategy {strategy!r}")

    def transform(self, df: DataFrame) -> DataFrame:
        return fill_nulls(df, self.values)


@saveable
@dataclass(frozen=True)
class NullAsCategory:
    """Encodes null as its own category: nulls become empty strings and all other values get a prefix."""

    columns: list[str]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                name: F.concat_ws("=", F.lit(""), to_column(name))
                for name in self.columns
            }
        )


@saveable
@dataclass(frozen=True)
class Scaler:
    """Adds ``<column>_scaled``, computed as ``(value - centre) / spread``.

    The result is 0 if the spread is 0, and null if the value is null or no spread could be fitted.
    """

    centres: dict[str, float | None]
    spreads: dict[str, float | None]

    @classmethod
    def standard(
        cls, train_df: DataFrame, columns: Sequence[str], centre: bool = False
    ) -> Scaler:
        """Scale by the sample standard deviation, treated as 0 if there is only one distinct value."""

        def compute_moments(name: str) -> Column:
            return F.array(
                F.avg(name),
                F.when(has_multiple_values(name), F.stddev_samp(name)).when(
                    ~has_multiple_values(name), 0.0
                ),
            )

        stats = dict(zip(columns, train_df.agg(*map(compute_moments, columns)).first()))
        centres = {name: mean if centre else 0.0 for name, (mean, _) in stats.items()}
        return cls(centres, {name: stddev for name, (_, stddev) in stats.items()})

    @classmethod
    def robust(cls, train_df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Scale by the exact interquartile range, which is robust to outliers, without centring."""
        quartiles = column_quantiles(
            train_df, columns, {"q1": 0.25, "q3": 0.75}
        ).collect()
        iqrs = {name: q3 - q1 for name, q1, q3 in quartiles}
        return cls(
            dict.fromkeys(columns, 0.0), {name: iqrs.get(name) for name in columns}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        def scale_column(name: str) -> Column:
            value = to_column(name).cast("double") - F.lit(self.centres[name])
            spread = self.spreads[name]
            return (
                F.when(value.isNotNull(), 0.0) if spread == 0 else value / F.lit(spread)
            )

        return df.withColumns(
            {f"{name}_scaled": scale_column(name) for name in self.spreads}
        )


def tokenize_categories(columns: Sequence[str]) -> Column:
    """Tokenize several string columns into one array. Missing values become the token "unknown"."""
    return words(
        F.concat_ws(
            " ",
            *(
                F.coalesce(nullify_placeholders(c), F.lit(UNKNOWN_TOKEN))
                for c in columns
            ),
        )
    )


@saveable
@dataclass(frozen=True)
class CategoryEmbedding:
    """Embeds a row's categorical values as the mean of their tokens' Word2Vec vectors.

    Tokens that co-occur get similar vectors. Out-of-vocabulary tokens count as zero vectors.
    """

    columns: list[str]
    output: str
    vectors: Word2VecModel

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        columns: Sequence[str],
        output: str,
        size: int = 5,
        seed: int = SEED,
    ) -> CategoryEmbedding:
        combinations = train_df.groupBy(*columns).agg(F.count("*").alias("_rows"))
        tokens = combinations.select(
            "_rows", F.posexplode(tokenize_categories(columns)).alias("at", "token")
        )
        row_count_expr = total(F.when(F.col("at") == 0, F.col("_rows")))
        row_count, vocab_size = tokens.agg(
            row_count_expr, F.count_distinct("token")
        ).first()
        if vocab_size > MAX_TOKENS:
            raise ValueError(
                f"{vocab_size} distinct words are too many to send to every task"
            )
        # MLlib trains on a single partition by default.
        num_partitions = max(2, num_training_partitions(row_count))
        word2vec = Word2Vec(
            vectorSize=size,
            minCount=0,
            numPartitions=num_partitions,
            seed=seed,
            inputCol="_tokens",
            outputCol=output,
        )
        # Partition and sort by a hash of each row so the training order is the same on any cluster.
        corpus = train_df.select(
            tokenize_categories(columns).alias("_tokens"),
            F.xxhash64(F.to_json(F.struct("*"))),
        )
        corpus = (
            corpus.toDF("_tokens", "_draw")
            .repartition(num_partitions, "_draw")
            .sortWithinPartitions("_draw")
        )
        return cls(list(columns), output, word2vec.fit(corpus))

    def transform(self, df: DataFrame) -> DataFrame:
        embedded = self.vectors.transform(
            df.withColumn("_tokens", tokenize_categories(self.columns))
        )
        return embedded.withColumn(self.output, vector_to_array(self.output)).drop(
            "_tokens"
        )
