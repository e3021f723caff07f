-- uses: best_run_per_sweep, ml_lineage_tuples, training_gate_audit, policy_hook_export
SELECT run_id, tracking_id, dataset_id, accuracy,
       concat_ws('/', 'lineage', dataset_id, (started_at AT TIME ZONE 'UTC')::DATE, run_id, 'model-evidence',
                 tracking_id || '.json') AS manifest_path,
       lineage_sha256, hook_sha256
FROM experiment_runs JOIN ml_lineage_tuples USING (tracking_id) JOIN policy_hook_export USING (dataset_id)
WHERE problems = '' AND regexp_full_match(tracking_id, '[^/\\]+')
  AND tracking_id IN (SELECT tracking_id FROM best_run_per_sweep)
  AND tracking_id IN (SELECT tracking_id FROM training_gate_audit WHERE verdict = 'allowed')
