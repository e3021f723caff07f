-- uses: slo_results
WITH judged AS (
    SELECT round_id, bool_and(status = 'pass') AS passed,
           coalesce(string_agg(slo_id, ',' ORDER BY service_no) FILTER (status <> 'pass'), '') AS failing_slos,
           list(struct_pack(detail, service_name, slo_id, status) ORDER BY service_no) AS results
    FROM slo_results
    GROUP BY round_id
), documents AS (
    SELECT *, to_json({environment: environment, generated_at: ${evidence_time_text}, product_id: product_id,
                       runtime_version: runtime_version, schema_version: 'v1', slo_results: results}) AS utf8_json
    FROM judged JOIN (SELECT DISTINCT *, checked_at AS instant FROM health_rounds) USING (round_id)
)
SELECT round_id, product_id, passed, failing_slos, CASE WHEN passed THEN sha256(${ascii_json}) END AS record_sha256
FROM documents
