"""Encode columns as model features: numeric columns pass through and strings become unordered categories."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from tablemill.functions.bins import ordinal_code
from tablemill.functions.columns import (
    all_of,
    columns_of_type,
    require_columns,
    text_columns,
    to_column,
)
from tablemill.ml.persistence import saveable
from tablemill.operators.reshaping import unpivot_columns
from tablemill.workspace import collect_at_most

# Categories are stored in the model and sent to every task. Above this limit, use ``operators.encoding`` first.
MAX_CATEGORIES = 1_000_000


def features_by_type(
    df: DataFrame, label_col: str, exclude: Collection[str] = ()
) -> list[str]:
    """Return all numeric, boolean and string columns except ``label_col`` and those in ``exclude``."""
    return columns_of_type(
        df, (NumericType, BooleanType, StringType), [label_col, *exclude]
    )


@saveable
@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes numeric and string columns as a feature vector.

    ``numbers`` lists the numeric columns. ``categories`` maps each string column to its training values, most
    frequent first. ``with_nulls`` lists the string columns that contained nulls in the training data.
    """

    numbers: list[str]
    categories: dict[str, list[str]]
    with_nulls: list[str] = field(default_factory=list)

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: Sequence[str], limit: int = MAX_CATEGORIES
    ) -> FeatureEncoder:
        require_columns(train_df, features)
        categories: dict[str, list[str]] = {
            name: [] for name in text_columns(train_df.select(*features))
        }
        cols_with_nulls = []
        if categories:
            values_df = unpivot_columns(train_df, list(categories), "string")
            counts = collect_at_most(
                values_df.groupBy("column_name", "value").count(), limit, "categories"
            )
            for row in counts.sort_by(
                [("count", "descending"), ("value", "ascending")]
            ).to_pylist():
                if row["value"] is None:
                    cols_with_nulls.append(row["column_name"])
                else:
                    categories[row["column_name"]].append(row["value"])
        return cls(
            [name for name in features if name not in categories],
            categories,
            sorted(cols_with_nulls),
        )

    @property
    def columns(self) -> list[str]:
        return [*self.numbers, *self.categories]

    def slots(self, one_hot: bool) -> list[str]:
        """Return the source column for each position in the feature vector."""
        if not one_hot:
            return self.columns
        return [
            *self.numbers,
            *(name for name, values in self.categories.items() for _ in values),
        ]

    def knows(self) -> Column:
        """Return a predicate that is true when all of a row's categorical values were seen in training."""
        return all_of(
            ordinal_code(name, values).isNotNull()
            for name, values in self.categories.items()
        )

    def vectorize(self, df: DataFrame, one_hot: bool) -> DataFrame:
        """Add the MLlib ``features`` vector column.

        Unseen and null categories share one extra index, or are all zeros when one-hot encoded.
        """
        require_columns(df, self.columns)
        index_exprs = {
            f"_{name}_index": F.coalesce(
                ordinal_code(name, values, start=0), F.lit(len(values))
            )
            for name, values in self.categories.items()
        }
        # MLlib uses column metadata to identify nominal features and their cardinality.
        # Trees require at least as many rows as declared categories, but tolerate an undeclared index.
        cardinalities = [
            len(values) + (one_hot or name in self.with_nulls)
            for name, values in self.categories.items()
        ]
        attrs = [
            {"type": "nominal", "num_vals": max(cardinality, 2 - one_hot)}
            for cardinality in cardinalities
        ]
        if one_hot and index_exprs:
            encoded_cols = [f"_{name}_indicators" for name in self.categories]
            annotated_cols = (
                index_exprs[name].alias(name, metadata={"ml_attr": attr})
                for name, attr in zip(index_exprs, attrs)
            )
            df = df.select("*", *annotated_cols)
            df = (
                OneHotEncoder(inputCols=list(index_exprs), outputCols=encoded_cols)
                .fit(df)
                .transform(df)
            )
            assembler = VectorAssembler(
                inputCols=[*self.numbers, *encoded_cols], outputCol="features"
            )
            return assembler.transform(df).drop(*index_exprs, *encoded_cols)

        # Build the dense vector directly, since VectorAssembler would block predicate pushdown for later filters.
        nominal_attrs = [
            {**attr, "idx": i} for i, attr in enumerate(attrs, len(self.numbers))
        ]
        vector_metadata = {
            "num_attrs": len(self.columns),
            "attrs": {"nominal": nominal_attrs} if nominal_attrs else {},
        }
        values = F.array(
            *(
                to_column(value).cast("double")
                for value in [*self.numbers, *index_exprs.values()]
            )
        )
        return df.select(
            "*",
            array_to_vector(values).alias(
                "features", metadata={"ml_attr": vector_metadata}
            ),
        )
