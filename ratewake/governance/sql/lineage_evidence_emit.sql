-- uses: lineage_join
WITH facts AS (
    SELECT *, started_at AS instant, ${evidence_time_text} AS evidence_timestamp, 's3' AS object_store_provider,
           'lake' AS sql_catalog, schema_name AS sql_schema, table_name AS sql_table
    FROM lineage_join JOIN governed_outputs USING (run_id, dataset_id)
    WHERE outcome = 'ok'
), documents AS (
    SELECT *, to_json(struct_pack(
        asset_key, bucket, dataset_id, environment, evidence_timestamp, object_path, object_store_provider, product_id,
        run_id, runtime_version, snapshot_id, sql_catalog, sql_schema, sql_table, table_fqn)) AS utf8_json
    FROM facts
)
SELECT *, sha256(record_json) AS record_sha256
FROM (SELECT run_id, dataset_id, manifest_path, ${ascii_json} AS record_json FROM documents)
