-- uses: numbered_snapshots
SELECT table_id, snapshot_id,
       ((epoch_us(TIMESTAMPTZ '2024-12-31 00:00:00+00') - epoch_us(committed_at)) // 86400000000)::INT AS age_days,
       EXISTS (FROM experiment_runs e WHERE e.snapshot_id = s.snapshot_id) AS used_by_model
FROM numbered_snapshots s
WHERE NOT is_current AND committed_at < TIMESTAMPTZ '2024-12-24 00:00:00+00'
