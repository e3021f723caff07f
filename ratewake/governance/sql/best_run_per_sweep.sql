SELECT run_id, tracking_id, model_type, n_estimators, max_depth, accuracy,
       count(*) OVER sweep AS run_count, count(*) FILTER (isfinite(accuracy)) OVER sweep AS scored_count
FROM experiment_runs
WHERE run_id IS NOT NULL
WINDOW sweep AS (PARTITION BY run_id)
QUALIFY isfinite(accuracy) AND row_number() OVER (
    sweep ORDER BY isfinite(accuracy) DESC NULLS LAST, accuracy DESC, started_at, tracking_id) = 1
