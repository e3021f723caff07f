WITH drills AS (
    SELECT DISTINCT drill_id, product_id, environment, runtime_version, drilled_at AS instant, allow_unhealthy,
           lower(trim(current_git_commit, ' ')) AS current_commit, trim(rollback_target_tag, ' ') AS tag,
           lower(trim(rollback_target_commit, ' ')) AS target_commit,
           list_filter(list_concat(
               list_transform(checks, lambda c: {
                   detail: c.detail, gate_id: 'runtime.' || replace(lower(c.service_name), ' ', '_'),
                   status: CASE WHEN c.status = 'PASS' THEN 'pass' ELSE 'fail' END}),
               list_transform(gates, lambda g: {
                   detail: g.detail, gate_id: g.gate_id,
                   status: CASE WHEN g.status = 'pass' THEN 'pass' ELSE 'fail' END})),
               lambda g: g.gate_id IS NOT NULL) AS results
    FROM rollback_drills
), judged AS (
    SELECT *, list_sort(list_distinct([g.gate_id FOR g IN results IF g.status = 'fail'])) AS failing,
           CASE WHEN (tag <> '' AND regexp_full_match(target_commit, '[0-9a-f]{40}')) IS NOT TRUE THEN 'bad_target'
                WHEN (regexp_full_match(current_commit, '[0-9a-f]{40}') AND product_id <> '' AND environment <> ''
                      AND runtime_version <> '' AND len(results) > 0) IS NOT TRUE THEN 'bad_request'
                WHEN len(failing) = 0 THEN 'ready'
                WHEN allow_unhealthy THEN 'unhealthy'
                ELSE 'blocked' END AS verdict
    FROM drills
), documents AS (
    SELECT *, to_json({
        current_git_commit: current_commit, environment: environment, gates: results,
        generated_at: ${evidence_time_text}, product_id: product_id,
        rollback_commands: ['git checkout ' || tag, 'make down', 'make up', 'make verify', 'make demo'],
        rollback_target_commit: target_commit, rollback_target_tag: tag, runtime_checks_passed: verdict = 'ready',
        runtime_version: runtime_version, schema_version: 'v1'}) AS utf8_json
    FROM judged
)
SELECT drill_id, coalesce(array_to_string(failing, ','), '') AS failing_gates, verdict,
       CASE WHEN verdict IN ('ready', 'unhealthy') THEN sha256(${ascii_json}) END AS record_sha256
FROM documents
