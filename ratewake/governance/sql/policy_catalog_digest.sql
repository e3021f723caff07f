-- uses: policy_hook_export
SELECT hook_count, (SELECT count(*) FROM dataset_contracts) - hook_count AS invalid_count,
       strlen(document) AS catalog_bytes, sha256(document) AS catalog_sha256
FROM (SELECT count(*) AS hook_count,
             '{"enforcement_mode":"metadata_only","hooks":[' || string_agg(hook_json, ',' ORDER BY dataset_id)
                 || '],"schema_version":"v1"}' AS document
      FROM policy_hook_export)
WHERE hook_count > 0
