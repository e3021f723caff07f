-- uses: valid_contracts, upstream_closure, verified_manifests
WITH members(gold_id, member_id, depth) AS (
    SELECT dataset_id, dataset_id, 0 FROM valid_contracts
    UNION ALL SELECT dataset_id, upstream_id, depth FROM upstream_closure WHERE dataset_id <> upstream_id
), latest AS (
    SELECT dataset_id AS member_id, count(*) OVER (PARTITION BY dataset_id) AS found, manifest_path, run_id, snapshot_id
    FROM verified_manifests
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY dataset_id ORDER BY instant DESC, manifest_path DESC) = 1
)
SELECT gold_id, member_id, depth, coalesce(found, 0) AS manifest_count, manifest_path, run_id, snapshot_id,
       bool_and(found IS NOT NULL) OVER (PARTITION BY gold_id) AS pack_complete
FROM members LEFT JOIN latest USING (member_id)
WHERE gold_id IN (SELECT dataset_id FROM valid_contracts WHERE layer = 'gold')
