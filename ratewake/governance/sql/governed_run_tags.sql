-- uses: ml_lineage_tuples, training_gate_audit, policy_hook_export
FROM (
    SELECT tracking_id, snapshot_id, run_id, feature_version, code_commit, data_contract_hash, dataset_id,
           lineage_sha256 AS ml_lineage_sha256, hook_sha256 AS policy_hook_sha256, 'v1' AS ml_lineage_schema,
           'v1' AS policy_hook_schema, 'metadata_only' AS policy_enforcement_mode
    FROM experiment_runs JOIN ml_lineage_tuples USING (tracking_id) JOIN policy_hook_export USING (dataset_id)
    WHERE problems = '' AND tracking_id IN (SELECT tracking_id FROM training_gate_audit WHERE verdict = 'allowed')
) UNPIVOT (tag_value FOR tag_name IN (COLUMNS(* EXCLUDE (tracking_id))))
