-- uses: pending_evidence, numbered_snapshots
WITH versioned AS (
    SELECT g.*, 'warehouse.lake.' || schema_name || '.' || table_name AS table_fqn, snapshot_id, bucket, object_path
    FROM (FROM governed_outputs SEMI JOIN pending_evidence USING (run_id, dataset_id)) g
    LEFT JOIN numbered_snapshots s ON s.table_id = g.table_id AND committed_at <= fetched_at
    QUALIFY row_number() OVER (PARTITION BY run_id, dataset_id ORDER BY version_no DESC) = 1
)
SELECT run_id, dataset_id, v.table_fqn, snapshot_id, bucket, object_path,
       CASE WHEN c.table_fqn IS NULL THEN 'no_catalog_entry'
            WHEN coalesce(len(list_filter(owners, lambda o: o.owner_name <> '' OR o.display_name <> '')), 0) = 0
            THEN 'no_owner'
            WHEN snapshot_id IS NULL THEN 'no_snapshot'
            WHEN bucket IS NULL THEN 'bad_location'
            WHEN reported_id IS NULL THEN 'no_run_snapshot'
            WHEN reported_id <> snapshot_id THEN 'snapshot_mismatch'
            WHEN contains('/' || object_path || '/', '/../') OR regexp_matches(run_id, '[/\\]')
              OR (run_id <> '' AND product_id <> '' AND environment <> '' AND runtime_version <> ''
                  AND schema_name <> '' AND table_name <> '') IS NOT TRUE THEN 'bad_record'
            ELSE 'ok' END AS outcome
FROM versioned v LEFT JOIN catalog_entries c ON c.table_fqn = v.table_fqn
