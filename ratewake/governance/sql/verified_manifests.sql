WITH documents AS (
    SELECT manifest_path, CASE WHEN json_valid(manifest) THEN manifest END::JSON AS document FROM audit_manifests
), parsed AS (
    SELECT *, document -> '$.record' AS record,
           from_json(record, '{"asset_key": "VARCHAR", "bucket": "VARCHAR", "dataset_id": "VARCHAR",
               "environment": "VARCHAR", "evidence_timestamp": "VARCHAR", "object_path": "VARCHAR",
               "object_store_provider": "VARCHAR", "product_id": "VARCHAR", "run_id": "VARCHAR",
               "runtime_version": "VARCHAR", "snapshot_id": "VARCHAR", "sql_catalog": "VARCHAR",
               "sql_schema": "VARCHAR", "sql_table": "VARCHAR", "table_fqn": "VARCHAR"}') AS r
    FROM documents
), timed AS (
    SELECT *, CASE WHEN regexp_full_match(r.evidence_timestamp,
                                          '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                   THEN try_cast(r.evidence_timestamp AS TIMESTAMPTZ) END AS instant
    FROM parsed
), rewritten AS (
    SELECT *, to_json(struct_update(r, evidence_timestamp := ${evidence_time_text})) AS utf8_json FROM timed
)
SELECT manifest_path, r.dataset_id, r.run_id, r.snapshot_id, instant,
       CASE WHEN json_type(record) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN list_sort(json_keys(record)) <> json_keys(utf8_json)
              OR NOT list_bool_and(list_transform(json_keys(utf8_json), lambda field:
                     CASE field WHEN 'snapshot_id' THEN json_type(record, '$.' || field) IN ('VARCHAR', 'NULL')
                          ELSE json_type(record, '$.' || field) = 'VARCHAR' AND (record ->> field) <> '' END))
              OR NOT regexp_full_match(r.dataset_id, '[a-z][a-z0-9_]*[.][a-z][a-z0-9_]*')
              OR regexp_matches(r.run_id, '[/\\]')
              OR starts_with(r.object_path, '/') OR contains('/' || r.object_path || '/', '/../')
              OR instant IS NULL THEN 'bad_record'
            WHEN (document ->> '$.record_sha256') IS DISTINCT FROM sha256(${ascii_json}) THEN 'digest_mismatch'
            WHEN manifest_path <> concat_ws('/', 'lineage', r.dataset_id, (instant AT TIME ZONE 'UTC')::DATE,
                                            r.run_id, 'manifest.json') THEN 'misplaced'
            ELSE 'ok' END AS verdict
FROM rewritten
