"""Train one random forest per group, for many groups of any size, in one job.

Trees are grown level by level from histograms: sums of weights and labels per tree, node, feature and bin. Histograms
are additive across partitions. A group that fits in one task is trained entirely in that task, while larger groups
take one Spark pass over their partitions per level. Both paths produce the same forest.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import all_not_null, constant
from tablemill.functions.hashing import SEED
from tablemill.ml.blocks import as_matrix
from tablemill.ml.persistence import saveable
from tablemill.ml.routing import ROWS_PER_PART, GroupPartitions, score_by_group
from tablemill.operators.ordering import get_latest_per_key
from tablemill.sources.versioned import VersionedTable
from tablemill.workspace import limit_partitions, materialize

# Bin edges combine per-group quantiles, which are denser in the tails, with equal-width steps over the feature's range.
_QUANTILE_CUTS = ((1 - np.cos(np.linspace(0, np.pi, 41))) / 2).tolist()
_EVEN_CUTS = 16
# Poisson(1) CDF, used to sample each row's bootstrap count per tree.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 18)]))

# A forest is stored as parallel node arrays, roots first. A row's next node is ``left``, or ``left + 1`` if its
# ``feature`` value exceeds ``cut``. Leaves point to themselves.
_MODEL_SCHEMA = (
    "n_used bigint, label_variance double, mse double, forest struct<trees: int, least: double, greatest: double, "
    "feature: array<smallint>, cut: array<double>, left: array<int>, value: array<double>>"
)


@saveable
@dataclass(frozen=True)
class GroupForests:
    """Per-group forests exposed as one model. Each row, identified by ``key``, is scored by its group's forest.

    ``models`` has one row per value of ``by``: its ``forest``, ``n_used``, ``label_variance`` and training ``mse``.
    """

    by: str
    key: str
    features: list[str]
    models: DataFrame

    def transform(self, df: DataFrame, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
        """Add a ``prediction`` column, which is null if the group has no forest or any feature is null."""
        return score_by_group(
            df,
            self.models.select(self.by, "forest"),
            self.key,
            self.features,
            _score,
            rows_per_part,
        )


def fit_forest_per_group(
    df: DataFrame,
    by: str,
    key: str,
    features: Sequence[str],
    label: str,
    trees: int = 16,
    max_depth: int = 7,
    seed: int = SEED,
    rows_per_part: int = 5 * ROWS_PER_PART,
) -> GroupForests:
    """Fit bagged squared-error trees independently for each group, using all of its rows that have no nulls."""
    feature_cols = [F.col(name).cast("double") for name in features]
    train_df = df.where(all_not_null([by, *features, label])).select(
        by,
        F.xxhash64(F.lit(seed), key).alias("draw"),
        F.array(*feature_cols).alias("values"),
        F.col(label).cast("double").alias("label"),
    )
    probs = constant(_QUANTILE_CUTS, "array<double>")
    quantiles = F.array(
        *(
            F.percentile_approx(F.col("values")[i], probs, 1000)
            for i in range(len(features))
        )
    )
    aggs = {
        "count": F.count("*"),
        "quantiles": quantiles,
        "labels": F.percentile_approx("label", [0, 0.5, 1], 10),
    }
    stats_df = materialize(
        limit_partitions(train_df).groupBy(by).agg(*aggs.values()).toDF(by, *aggs)
    )
    partitions = GroupPartitions.deal(train_df, [by], "draw", rows_per_part, stats_df)

    def init_state(group_stats: pa.Table) -> _ForestState:
        return _ForestState.start(
            group_stats["quantiles"][0].as_py(), group_stats["labels"][0].as_py(), trees
        )

    def fit_single_partition(partition: pa.Table, group_stats: pa.Table) -> tuple:
        state = init_state(group_stats)
        sample = state.bootstrap(partition)
        for _ in range(max_depth):
            state = state.grown(state.histograms(sample))
        return state.result(state.errors(partition))

    def filter_groups(condition: str) -> tuple[GroupPartitions, DataFrame]:
        return replace(
            partitions, rows=partitions.rows.where(condition)
        ), partitions.counted(stats_df).where(condition).drop("_parts")

    small_groups, small_stats_df = filter_groups("_parts = 1")
    models_df = replace(small_groups, most=1).reduce(
        fit_single_partition, None, tuple, _MODEL_SCHEMA, small_stats_df
    )
    if partitions.most > 1:
        models_df = models_df.union(
            _fit_in_passes(*filter_groups("_parts > 1"), init_state, max_depth)
        )
    return GroupForests(by, key, list(features), models_df)


def _fit_in_passes(
    partitions: GroupPartitions,
    stats_df: DataFrame,
    init_state: Callable[[pa.Table], _ForestState],
    max_depth: int,
) -> DataFrame:
    def load_state(context: pa.Table) -> _ForestState:
        return (
            cloudpickle.loads(context["growth"][0].as_py())
            if "growth" in context.column_names
            else init_state(context)
        )

    def build_histograms(partition: pa.Table, context: pa.Table) -> tuple:
        return (state := load_state(context)), state.histograms(
            state.bootstrap(partition)
        )

    def sum_errors(partition: pa.Table, context: pa.Table) -> tuple:
        return (state := load_state(context)), state.errors(partition)

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0], left[1] + right[1]

    def grow_level(acc: tuple) -> list[bytes]:
        return [cloudpickle.dumps(acc[0].grown(acc[1]))]

    states_df = stats_df
    partitions = replace(partitions, rows=materialize(partitions.rows))
    for _ in range(max_depth):
        states_df = materialize(
            partitions.reduce(
                build_histograms, merge, grow_level, "growth binary", states_df
            )
        )
    return partitions.reduce(
        sum_errors, merge, lambda acc: acc[0].result(acc[1]), _MODEL_SCHEMA, states_df
    )


@dataclass
class _BootstrapSample:
    """Feature values and their ``bins``, plus one entry per sampled (tree, row) pair tracking its current ``node``."""

    values: np.ndarray
    bins: np.ndarray
    row: np.ndarray
    node: np.ndarray
    weight: np.ndarray
    weighted_label: np.ndarray


@dataclass(frozen=True)
class _ForestState:
    """One group's training state. The last ``open`` nodes can still be split. Labels are centred on ``centre``."""

    cuts: np.ndarray
    centre: float
    forest: dict
    open: int

    @classmethod
    def start(
        cls, quantiles: list[list[float]], labels: list[float], trees: int
    ) -> _ForestState:
        bin_edges = np.sort(
            [
                [*q[:-1], *np.linspace(q[0], q[-1], _EVEN_CUTS + 1)[1:-1]]
                for q in quantiles
            ]
        )
        label_min, median, label_max = labels
        forest = {
            "trees": trees,
            "least": label_min,
            "greatest": label_max,
            **_leaves(0, np.full(trees, median)),
        }
        return cls(bin_edges, median, forest, trees)

    def bootstrap(self, partition: pa.Table) -> _BootstrapSample:
        """Sample rows for each tree by row hash, so the bootstrap is independent of partitioning."""
        partition = partition.sort_by("draw")
        num_trees = self.forest["trees"]
        values = as_matrix(partition["values"])
        hashes = partition["draw"].to_numpy()
        uniforms = (
            pd.util.hash_array((hashes + np.arange(num_trees)[:, None]).ravel())
            / 2.0**64
        )
        counts = np.searchsorted(_POISSON_CDF, uniforms).reshape(num_trees, -1)
        node, row = np.nonzero(counts)
        bins = np.array(list(map(np.searchsorted, self.cuts, values.T)))
        weight = counts[node, row].astype(float)
        return _BootstrapSample(
            values,
            bins,
            row,
            node,
            weight,
            weight * (partition["label"].to_numpy()[row] - self.centre),
        )

    def histograms(self, sample: _BootstrapSample) -> np.ndarray:
        """Sum the weights and weighted labels per open node, feature and bin."""
        sample.node = _descend(self.forest, sample.node, sample.values, sample.row)
        (num_features, num_edges), level_start = (
            self.cuts.shape,
            len(self.forest["left"]) - self.open,
        )
        active = np.flatnonzero(sample.node >= level_start)
        bin_indices = (sample.node[active] - level_start) * (
            num_edges + 1
        ) + sample.bins[:, sample.row[active]]
        stats = sample.weight[active], sample.weighted_label[active]
        sums = [
            np.bincount(idx, stat, self.open * (num_edges + 1))
            for stat in stats
            for idx in bin_indices
        ]
        return np.reshape(sums, (2, num_features, self.open, num_edges + 1)).transpose(
            0, 2, 1, 3
        )

    def grown(self, histograms: np.ndarray) -> _ForestState:
        """Return the state after applying the split that most reduces squared error at each open node."""
        if not self.open:
            return self
        left = histograms.cumsum(axis=3).reshape(2, self.open, -1)
        right = left[:, :, -1:] - left
        mean = left[1, :, -1:] / np.maximum(left[0, :, -1:], 1)
        weight_prod = left[0] * right[0]
        gains = np.where(
            weight_prod > 0,
            np.abs(left[1] - left[0] * mean) / np.sqrt(np.maximum(weight_prod, 1)),
            0,
        )
        max_gain = gains.max(axis=1, keepdims=True)
        node = np.flatnonzero(max_gain > 1e-12 * np.abs(mean))
        # Treat gains that differ only because of floating-point summation order as ties.
        best = (gains >= max_gain * (1 - 1e-9)).argmax(axis=1)[node]
        feature, split_bin = np.divmod(best, histograms.shape[3])

        num_nodes = len(self.forest["left"])
        child_means = np.column_stack(
            [side[1, node, best] / side[0, node, best] for side in (left, right)]
        ).ravel()
        new_leaves = _leaves(num_nodes, self.centre + child_means)
        forest = self.forest | {
            name: np.concatenate([self.forest[name], new])
            for name, new in new_leaves.items()
        }
        forest["value"][num_nodes - self.open : num_nodes] = self.centre + mean[:, 0]
        node += num_nodes - self.open
        forest["feature"][node], forest["cut"][node] = (
            feature,
            self.cuts[feature, split_bin],
        )
        forest["left"][node] = new_leaves["left"][::2]
        return replace(self, forest=forest, open=len(child_means))

    def errors(self, partition: pa.Table) -> np.ndarray:
        """Return the row count and the sums of centred labels, squared centred labels and squared errors."""
        partition = partition.sort_by("draw")
        labels = partition["label"].to_numpy()
        centred = labels - self.centre
        residuals = labels - _predict(self.forest, as_matrix(partition["values"]))
        return np.array(
            [
                len(labels),
                centred.sum(),
                np.square(centred).sum(),
                np.square(residuals).sum(),
            ]
        )

    def result(self, error_sums: np.ndarray) -> tuple:
        _, mean, mean_square, mse = error_sums / error_sums[0]
        return int(error_sums[0]), mean_square - mean**2, mse, self.forest


def _leaves(start_id: int, values: np.ndarray) -> dict[str, np.ndarray]:
    ids = np.arange(start_id, start_id + len(values), dtype=np.int32)
    return {
        "feature": np.zeros(len(ids), np.int16),
        "cut": np.full(len(ids), np.inf),
        "left": ids,
        "value": values,
    }


def _descend(
    forest: dict, node: np.ndarray, values: np.ndarray, row: np.ndarray
) -> np.ndarray:
    previous = None
    while not np.array_equal(node, previous):
        node, previous = (
            forest["left"][node]
            + (values[row, forest["feature"][node]] > forest["cut"][node]),
            node,
        )
    return node


def _predict(forest: dict, values: np.ndarray) -> np.ndarray:
    row, root = np.indices((len(values), forest["trees"]))
    # The mean leaf value can only fall outside the label range because of floating-point error.
    return (
        forest["value"][_descend(forest, root, values, row)]
        .mean(axis=1)
        .clip(forest["least"], forest["greatest"])
    )


def _score(stored: pa.StructScalar, features: pa.Table) -> np.ndarray:
    forest = {
        name: (
            scalar.values.to_numpy()
            if isinstance(scalar, pa.ListScalar)
            else scalar.as_py()
        )
        for name, scalar in stored.items()
    }
    return _predict(
        forest,
        np.column_stack([column.to_numpy() for column in features.columns]).astype(
            np.float64
        ),
    )


class GroupModelStore:
    """A versioned store of per-group forests. Groups missing from a training run keep their previous model."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path)

    def add(self, forests: GroupForests) -> DataFrame:
        """Save a training run and return its stored rows, each with a ``model_ref`` to pass to ``load``."""
        signature = {"by": forests.by, "key": forests.key, "features": forests.features}
        latest = self.table.version() if self.table.exists() else None
        if latest and latest.properties != signature:
            raise ValueError(
                f"the store holds models for {latest.properties}, not for {signature}"
            )
        run_id = latest.number + 1 if latest else 0
        models_df = forests.models.withColumn("training", F.lit(run_id))
        if latest:
            self.table.append(models_df)
        else:
            self.table.write(models_df, properties=signature)
        model_ref = F.concat(
            F.lit(f"{self.table.path}#{run_id}#"), _encode_group_key(forests.by)
        )
        return (
            self.table.read()
            .where(F.col("training") == run_id)
            .withColumn("model_ref", model_ref)
        )

    def newest(self) -> GroupForests:
        """Return the latest forest for each group."""
        forests = self._all()
        if len(self.table.version().segments) == 1:
            return forests
        return replace(
            forests,
            models=get_latest_per_key(forests.models, [forests.by], ["training"]),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_ref: str) -> GroupForests:
        """Load the forest identified by ``model_ref``."""
        path, run_id, group_key = model_ref.rsplit("#", 2)
        forests = cls(spark, path)._all()
        matches_ref = (F.col("training") == int(run_id)) & (
            _encode_group_key(forests.by) == group_key
        )
        return replace(forests, models=forests.models.where(matches_ref))

    def _all(self) -> GroupForests:
        return GroupForests(**self.table.version().properties, models=self.table.read())


def _encode_group_key(by: str) -> Column:
    return F.url_encode(F.col(by).cast("string"))
