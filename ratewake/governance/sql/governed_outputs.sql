-- uses: run_materializations, valid_contracts
SELECT run_id, dataset_id, asset_key, snapshot_id AS reported_id, table_id, schema_name, table_name,
       product_id, environment, runtime_version, started_at, fetched_at,
       concat_ws('/', 'lineage', dataset_id, (started_at AT TIME ZONE 'UTC')::DATE, run_id, 'manifest.json')
           AS manifest_path
FROM run_materializations
JOIN valid_contracts USING (asset_key)
JOIN run_payload_parse USING (run_id)
JOIN run_documents USING (run_id)
QUALIFY row_number() OVER (PARTITION BY run_id, asset_key ORDER BY file_name DESC) = 1
