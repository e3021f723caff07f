-- uses: ml_lineage_tuples, valid_contracts, run_payload_parse
WITH versions AS (
    SELECT table_id, snapshot_id, total_records AS training_rows,
           rank() OVER (PARTITION BY table_id ORDER BY committed_at DESC) - 1 AS newer_snapshots
    FROM table_snapshots
)
SELECT tracking_id, table_id, training_rows, newer_snapshots, status AS run_status,
       CASE WHEN problems <> '' THEN 'bad_tuple' WHEN table_id IS NULL THEN 'no_contract'
            WHEN newer_snapshots IS NULL THEN 'no_snapshot' WHEN status IS NULL THEN 'no_run'
            ELSE 'traced' END AS outcome
FROM experiment_runs
JOIN ml_lineage_tuples USING (tracking_id)
LEFT JOIN valid_contracts USING (dataset_id)
LEFT JOIN versions USING (table_id, snapshot_id)
LEFT JOIN run_payload_parse USING (run_id)
