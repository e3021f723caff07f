-- uses: valid_contracts, numbered_snapshots
SELECT table_id, version_no AS snapshot_count, snapshot_id, committed_at, total_records, bucket, object_path,
       table_id IN (SELECT table_id FROM valid_contracts) AS is_governed
FROM numbered_snapshots
WHERE is_current
