"""Reporting jobs for model training run history."""

from tablemill.plans.runs.reports import (
    flatten_run_export,
    latest_model_per_device,
    run_leaderboard,
)

__all__ = ["flatten_run_export", "latest_model_per_device", "run_leaderboard"]
