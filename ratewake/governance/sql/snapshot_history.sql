-- uses: numbered_snapshots
WITH RECURSIVE chain AS (
    SELECT table_id, snapshot_id, parent_id, [snapshot_id] AS visited FROM numbered_snapshots WHERE is_current
    UNION ALL
    SELECT p.table_id, p.snapshot_id, p.parent_id, list_append(visited, p.snapshot_id)
    FROM chain c JOIN table_snapshots p ON p.table_id = c.table_id AND p.snapshot_id = c.parent_id
    WHERE NOT list_contains(visited, p.snapshot_id)
)
SELECT s.table_id, s.snapshot_id, s.version_no::INT AS version_no, s.total_records - p.total_records AS record_delta,
       (len(visited) - 1)::INT AS steps_back
FROM numbered_snapshots s
LEFT JOIN table_snapshots p ON p.table_id = s.table_id AND p.snapshot_id = s.parent_id
LEFT JOIN chain c ON c.table_id = s.table_id AND c.snapshot_id = s.snapshot_id
