WITH judged AS (
    SELECT tracking_id, concat_ws(';',
        CASE WHEN regexp_matches(snapshot_id, '[^ \t\r\n]') IS NOT TRUE THEN 'snapshot_id' END,
        CASE WHEN regexp_matches(run_id, '[^ \t\r\n]') IS NOT TRUE OR regexp_matches(run_id, '[/\\]') THEN 'run_id' END,
        CASE WHEN regexp_matches(feature_version, '[^ \t\r\n]') IS NOT TRUE THEN 'feature_version' END,
        CASE WHEN regexp_full_match(code_commit, '[0-9a-f]{7,40}') IS NOT TRUE THEN 'code_commit' END,
        CASE WHEN regexp_full_match(data_contract_hash, '[0-9a-f]{64}') IS NOT TRUE THEN 'data_contract_hash' END
    ) AS problems,
    to_json(struct_pack(code_commit, data_contract_hash, feature_version, run_id, snapshot_id)) AS utf8_json
    FROM experiment_runs
)
SELECT tracking_id, problems, CASE WHEN problems = '' THEN sha256(${ascii_json}) END AS lineage_sha256 FROM judged
