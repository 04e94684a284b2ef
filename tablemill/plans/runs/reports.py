"""Reports on runs logged by an experiment tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemill.functions.parsing import parse_integer
from tablemill.ml.tracking import build_leaderboard, get_latest_and_best_runs, param
from tablemill.operators.reshaping import explode_maps
from tablemill.sources.files import read_json_lines, read_table

EXPORT_SCHEMA = (
    "run_id string, experiment_id bigint, "
    "params map<string,string>, metrics map<string,double>, tags map<string,string>"
)


def run_leaderboard(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` finished runs by validation F1, per experiment and data version so scores are comparable."""
    runs = read_table(spark, data_dir, "model_runs")
    group_cols = {
        "experiment_id": runs.experiment_id,
        "data_version": param("data_version"),
    }
    runs = runs.withColumn("max_depth", parse_integer(param("max_depth"), "int"))
    return build_leaderboard(runs, group_cols, "val_f1_score", k).select(
        "run_id", *group_cols, "place", "val_f1_score", "max_depth"
    )


def latest_model_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest training run and the run with the lowest mean squared error for each device."""
    return get_latest_and_best_runs(
        read_table(spark, data_dir, "model_runs"), by_tag="device", error="mse"
    )


def flatten_run_export(spark: SparkSession, json_dir: str) -> DataFrame:
    """Flatten a JSON Lines run export to long format: one row per parameter, metric and tag, regardless of key."""
    runs = read_json_lines(spark, json_dir, EXPORT_SCHEMA)
    entries = explode_maps(
        runs, ["run_id", "experiment_id"], ["params", "metrics", "tags"]
    )
    return entries.select(
        "run_id", "section", "entry_key", "experiment_id", "text_value", "number_value"
    )
