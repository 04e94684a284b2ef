"""Skew-tolerant grouped processing and scoring with per-group models.

There may be too many models to broadcast, and too many rows in a group for a single task. Large groups are
therefore salted into *partitions*, and per-group data is replicated to each of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType

from tablemill.functions.columns import all_not_null, require_columns
from tablemill.ml.blocks import repartition_and_group
from tablemill.operators.joins import broadcast_if_small
from tablemill.sources.files import to_struct_type
from tablemill.workspace import materialize

ROWS_PER_PART = 20_000
# Maximum number of partial aggregates merged by a single task.
_FAN_IN = 32


@dataclass(frozen=True)
class GroupPartitions:
    """Grouped rows, with large groups salted into multiple partitions.

    ``rows`` carries the salt in ``_part``, ``large`` lists the large groups with their partition count in
    ``_parts``, and ``most`` is the maximum partition count of any group.
    """

    by: list[str]
    rows: DataFrame
    large: DataFrame
    most: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        by: Sequence[str],
        key: str,
        rows_per_part: int,
        group_sizes: DataFrame | None = None,
    ) -> GroupPartitions:
        """Partition each group by a hash of ``key``. The ``by`` columns must not contain nulls.

        Passing a materialized ``group_sizes`` table with each group's ``count`` saves a scan.
        """
        is_large = F.col("count") > rows_per_part
        group_sizes = group_sizes or materialize(
            df.groupBy(*by).count().where(is_large)
        )
        large_groups = group_sizes.where(is_large).select(
            *by, F.ceil(F.col("count") / rows_per_part).alias("_parts")
        )
        max_parts = large_groups.agg(F.max("_parts")).first()[0] or 1
        partitions = cls(
            list(by),
            df,
            broadcast_if_small(large_groups) if max_parts > 1 else large_groups,
            max_parts,
        )
        return replace(
            partitions,
            rows=partitions.counted(df).withColumn(
                "_part", F.pmod(F.xxhash64(key), "_parts")
            ),
        )

    def counted(self, df: DataFrame) -> DataFrame:
        """Add each group's partition count as ``_parts``. ``df`` must contain the grouping columns."""
        if self.most == 1:
            return df.withColumn("_parts", F.lit(1).cast("long"))
        return (
            df.join(self.large, self.by, "left")
            .select(*df.columns, "_parts")
            .fillna(1, "_parts")
        )

    def apply(
        self,
        side_df: DataFrame,
        fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup each partition with its group's row in ``side_df`` and apply ``fn``. Either input may be empty."""
        cast_keys = {
            name: F.col(name).cast(self.rows.schema[name].dataType) for name in self.by
        }
        part_ids = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        replicas = (
            self.counted(side_df)
            .withColumns(cast_keys)
            .withColumn("_part", part_ids)
            .drop("_parts")
        )
        rows, replicas = (
            repartition_and_group(df, *self.by, "_part")
            for df in (self.rows.drop("_parts"), replicas)
        )
        return rows.cogroup(replicas).applyInArrow(fn, schema)

    def reduce(
        self,
        summarize: Callable[..., Any],
        merge: Callable[[Any, Any], Any] | None,
        finalize: Callable[[Any], Sequence],
        result_schema: str,
        side_df: DataFrame | None = None,
    ) -> DataFrame:
        """Tree-aggregate each group into one row with the grouping columns and those in ``result_schema``.

        ``summarize`` computes a partial aggregate from a partition's rows and, if ``side_df`` is given, the group's
        row in it. ``merge`` combines partial aggregates and is not needed if every group has a single partition.
        ``finalize`` converts the merged aggregate into the output values.
        """
        by, num_parts = self.by, self.most

        def build_stage(
            aggregate: Callable[..., Any],
        ) -> tuple[Callable[..., pa.Table], StructType]:
            is_final = num_parts == 1
            value_fields = to_struct_type(
                result_schema
                if is_final
                else "_part long, _order long, _summary binary"
            )
            schema = StructType([*self.rows.select(*by).schema, *value_fields])
            arrow_schema = to_arrow_schema(schema)

            def run_stage(rows: pa.Table, *side_inputs: pa.Table) -> pa.Table:
                if not rows.num_rows:
                    return pa.table({})
                summary = aggregate(rows, *side_inputs)
                part_id = rows["_part"][0].as_py()
                values = (
                    finalize(summary)
                    if is_final
                    else (part_id // _FAN_IN, part_id, cloudpickle.dumps(summary))
                )
                return pa.table(
                    [*rows.select(by)[:1].columns, *([value] for value in values)],
                    schema=arrow_schema,
                )

            return run_stage, schema

        def merge_summaries(summaries: pa.Table) -> Any:
            return reduce(
                merge,
                map(
                    cloudpickle.loads,
                    summaries.sort_by("_order")["_summary"].to_pylist(),
                ),
            )

        def apply_per_partition(
            df: DataFrame, fn: Callable[..., pa.Table], schema: StructType
        ) -> DataFrame:
            return repartition_and_group(df, *by, "_part").applyInArrow(
                lambda rows: fn(rows), schema
            )

        first_stage, schema = build_stage(summarize)
        if side_df is None:
            result = apply_per_partition(self.rows, first_stage, schema)
        else:
            result = self.apply(
                side_df, lambda rows, side_input: first_stage(rows, side_input), schema
            )
        while num_parts > 1:
            num_parts = math.ceil(num_parts / _FAN_IN)
            result = apply_per_partition(result, *build_stage(merge_summaries))
        return result


def score_by_group(
    df: DataFrame,
    models: DataFrame,
    key: str,
    features: list[str],
    predict: Callable[[pa.Scalar, pa.Table], np.ndarray],
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Add ``prediction`` using ``predict(model, features)``; null if the group has no model or a feature is null.

    ``models`` must contain the grouping columns followed by the model column.
    """
    *by, model_col = models.columns
    require_columns(df, [*by, key, *features])
    is_scorable = all_not_null([*by, *features])

    def score_partition(rows: pa.Table, model_rows: pa.Table) -> pa.Table:
        predictions = pa.nulls(rows.num_rows)
        if rows.num_rows and model_rows.num_rows:
            predictions = pa.array(
                np.asarray(predict(model_rows[model_col][0], rows.select(features)))
            )
        return rows.drop_columns("_part").append_column(
            "prediction", predictions.cast(pa.float64())
        )

    partitions = GroupPartitions.deal(df.where(is_scorable), by, key, rows_per_part)
    scored = partitions.apply(
        models,
        score_partition,
        StructType([*df.schema, StructField("prediction", DoubleType())]),
    )
    return scored.unionByName(df.where(~is_scorable), allowMissingColumns=True)
