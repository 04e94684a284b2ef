"""Experiment tracking that stores training runs in a Parquet table, so they can be compared with ordinary queries."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablemill.functions.columns import timestamp_ntz_literal
from tablemill.ml.persistence import load_model, save_model
from tablemill.ml.search import SearchResult
from tablemill.operators.ordering import top_k_per_group
from tablemill.sources import storage
from tablemill.sources.files import to_struct_type, create_local_dataframe
from tablemill.sources.versioned import utc_now
from tablemill.workspace import Workspace

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id string, experiment_id bigint, run_name string, parent_run_id string, run_status string, "
    "lifecycle_stage string, start_time timestamp_ntz, end_time timestamp_ntz, params map<string,string>, "
    "metrics map<string,double>, tags map<string,string>, model_path string"
)


def param(name: str) -> Column:
    return F.try_element_at("params", F.lit(name))


def tag(name: str) -> Column:
    return F.try_element_at("tags", F.lit(name))


def metric(name: str) -> Column:
    """Return a run's metric, or null if it is missing or NaN, since Spark sorts NaN above every number."""
    return F.nanvl(F.try_element_at("metrics", F.lit(name)), F.lit(None))


def active(runs: DataFrame) -> DataFrame:
    return runs.filter(F.col("lifecycle_stage") == "active")


def build_leaderboard(
    runs: DataFrame,
    by: Mapping[str, Column],
    metric_name: str,
    k: int,
    maximize: bool = True,
) -> DataFrame:
    """Return the top ``k`` finished, active runs per group by ``metric_name``, breaking ties by latest start time."""
    finished = (
        active(runs)
        .filter(F.col("run_status") == "FINISHED")
        .withColumns({**by, metric_name: metric(metric_name)})
    )
    order_by = [
        F.desc(metric_name) if maximize else F.asc(metric_name),
        F.desc("start_time"),
        "run_id",
    ]
    return top_k_per_group(
        finished.filter(F.col(metric_name).isNotNull()), list(by), order_by, k
    )


def get_latest_and_best_runs(runs: DataFrame, by_tag: str, error: str) -> DataFrame:
    """Summarize active runs per tag value: the run count, the last run to end and the run with the lowest ``error``.

    Runs with a null ``end_time`` are treated as the oldest. Ties are broken by the smallest ``run_id``.
    """
    tagged = (
        active(runs)
        .withColumns({by_tag: tag(by_tag), "_error": metric(error)})
        .dropna(subset=by_tag)
    )
    negated_end_time = F.lit("1970-01-01").cast("timestamp_ntz") - F.col("end_time")
    latest_run = F.min(
        F.struct(F.col("end_time").isNull(), negated_end_time, "run_id", "end_time")
    )
    best_run = F.min(F.when(F.col("_error").isNotNull(), F.struct("_error", "run_id")))
    return tagged.groupBy(by_tag).agg(
        F.count("*").alias("runs"),
        latest_run["run_id"].alias("newest_run_id"),
        latest_run["end_time"].alias("newest_end_time"),
        best_run["run_id"].alias("best_run_id"),
        best_run["_error"].alias(f"best_{error}"),
    )


@dataclass
class Run:
    """An in-progress run. Populate ``params``, ``metrics`` and ``tags`` before it ends."""

    run_log: ExperimentTracker
    name: str
    params: dict[str, Any] = field(default_factory=dict)
    metrics: dict[str, float | None] = field(default_factory=dict)
    tags: dict[str, str] = field(default_factory=dict)
    status: str = "RUNNING"
    start_time: datetime = field(default_factory=utc_now)
    end_time: datetime | None = None
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    model_path: str | None = None
    children: list[Run] = field(default_factory=list)

    def save_model(self, model: Any, path: str | None = None) -> str:
        """Save the model with the run's current parameters and metrics, by default in a per-run directory."""
        self.model_path = path or storage.join(
            self.run_log.folder, "models", self.run_id
        )
        metadata = {
            "run_id": self.run_id,
            "params": self.params,
            "metrics": self.metrics,
        }
        save_model(self.run_log.spark, model, self.model_path, **metadata)
        return self.model_path

    def add_search(self, search_result: SearchResult) -> None:
        """Record each trial as a child run and copy the best trial's parameters to this run."""
        self.params.update(search_result.best.params)
        for trial in search_result.trials:
            child = Run(
                self.run_log,
                f"{self.name}_trial_{trial.number}",
                trial.params,
                trial.metrics,
            )
            child.status, child.start_time, child.end_time = (
                trial.status,
                trial.start_time,
                trial.end_time,
            )
            self.children.append(child)

    def records(self, parent_run_id: str | None = None) -> Iterator[dict[str, Any]]:
        yield {
            "run_id": self.run_id,
            "experiment_id": self.run_log.experiment_id,
            "run_name": self.name,
            "parent_run_id": parent_run_id,
            "run_status": self.status,
            "lifecycle_stage": "active",
            "start_time": self.start_time,
            "end_time": self.end_time,
            "params": {name: str(value) for name, value in self.params.items()},
            "metrics": {
                name: None if value is None else float(value)
                for name, value in self.metrics.items()
            },
            "tags": self.tags,
            "model_path": self.model_path,
        }
        for child in self.children:
            yield from child.records(self.run_id)


class ExperimentTracker:
    """Tracks one experiment, storing its ``runs`` table and saved ``models`` under a single directory."""

    def __init__(self, spark: SparkSession, folder: str, experiment_id: int = 0):
        self.spark = spark
        self.folder = str(folder)
        self.experiment_id = experiment_id
        self.table_path = storage.join(folder, "runs")

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None
    ) -> ExperimentTracker:
        """Create a tracker for a job's output directory."""
        return cls(spark, Workspace(spark, job_name, output_dir).folder)

    @contextmanager
    def start(self, name: str, **params: Any) -> Iterator[Run]:
        """Track a block as a timed run and append it to the table on exit, as "FAILED" if the block raises."""
        run = Run(self, name, params, status="FAILED")
        try:
            yield run
            run.status = "FINISHED"
        finally:
            run.end_time = utc_now()
            log.info("run %s %s: %s %s", name, run.status, run.params, run.metrics)
            create_local_dataframe(self.spark, run.records(), RUN_SCHEMA).coalesce(
                1
            ).write.parquet(self.table_path, "append")

    def append_children(self, parent: Run, df: DataFrame) -> None:
        """Append one finished child run per row. Use this when the child runs do not fit in driver memory.

        ``df`` must have a unique ``run_name`` and may have ``params``, ``metrics``, ``tags`` and ``model_path``.
        """
        children = df.withColumns(
            {
                "run_id": F.md5(F.concat(F.lit(parent.run_id), "run_name")),
                "experiment_id": F.lit(self.experiment_id),
                "parent_run_id": F.lit(parent.run_id),
                "run_status": F.lit("FINISHED"),
                "lifecycle_stage": F.lit("active"),
                "start_time": timestamp_ntz_literal(parent.start_time),
                "end_time": timestamp_ntz_literal(utc_now()),
            }
        )
        children.to(to_struct_type(RUN_SCHEMA)).write.parquet(self.table_path, "append")

    def read(self) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(self.table_path)

    def find(self, **params: Any) -> DataFrame:
        """Return the finished runs that match all the given parameter values."""
        runs = self.read().filter(F.col("run_status") == "FINISHED")
        for name, value in params.items():
            runs = runs.filter(param(name) == str(value))
        return runs

    def newest(self, **params: Any) -> Row:
        """Return the latest finished run that has a saved model and matches the given parameter values."""
        runs_with_model = self.find(**params).filter(F.col("model_path").isNotNull())
        run = runs_with_model.orderBy(F.desc("end_time"), "run_id").first()
        if run is None:
            raise LookupError(
                f"{self.table_path} has no finished run with a model and {params}"
            )
        return run

    def load_newest_model(self, **params: Any) -> Any:
        return load_model(self.spark, self.newest(**params).model_path)
