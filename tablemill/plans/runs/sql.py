"""DuckDB reference queries that produce the expected results of the run reports."""

from tablemill.functions.sql import parse_integer

RUN_LEADERBOARD = f"""
WITH runs AS (SELECT *, params['data_version'] AS data_version, metrics['val_f1_score'] AS val_f1_score FROM model_runs)
SELECT run_id, experiment_id, data_version,
       (row_number() OVER (PARTITION BY experiment_id, data_version
                           ORDER BY val_f1_score DESC, start_time DESC, run_id))::INT AS place,
       val_f1_score, {parse_integer("params['max_depth']", "INT")} AS max_depth
FROM runs WHERE run_status = 'FINISHED' AND lifecycle_stage = 'active' AND NOT isnan(val_f1_score)
QUALIFY place <= 5
"""

LATEST_MODEL_PER_DEVICE = """
SELECT device, count(*) AS runs, first(run_id ORDER BY end_time DESC NULLS LAST, run_id) AS newest_run_id,
       max(end_time) AS newest_end_time, first(run_id ORDER BY mse, run_id) FILTER (NOT isnan(mse)) AS best_run_id,
       min(mse) FILTER (NOT isnan(mse)) AS best_mse
FROM (SELECT *, tags['device'] AS device, metrics['mse'] AS mse FROM model_runs)
WHERE lifecycle_stage = 'active' AND device IS NOT NULL GROUP BY device
"""
