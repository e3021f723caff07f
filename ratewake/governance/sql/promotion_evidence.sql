WITH requests AS (
    SELECT DISTINCT round_id, checks, promotion,
           CASE lower(trim(environment, ' ')) WHEN 'production' THEN 'production' WHEN 'prod' THEN 'production'
                WHEN 'staging' THEN 'staging' ELSE 'dev' END AS source_stage,
           CASE source_stage WHEN 'dev' THEN 'staging' WHEN 'staging' THEN 'production' END AS next_stage
    FROM health_rounds
    WHERE promotion IS NOT NULL
), gates(round_id, name, is_open) AS (
    SELECT round_id, 'runtime.' || replace(lower(c.service_name), ' ', '_'), c.status = 'PASS'
    FROM (SELECT round_id, unnest(checks) AS c FROM requests)
    UNION ALL
    SELECT round_id, g.gate_id, g.status IN ('pass', 'skip')
    FROM (SELECT round_id, unnest(promotion.gates) AS g FROM requests)
), results AS (
    SELECT round_id, count(name) AS gate_count,
           string_agg(DISTINCT name, ',' ORDER BY name) FILTER (is_open IS NOT TRUE) AS failing
    FROM gates
    GROUP BY round_id
)
SELECT round_id, source_stage, coalesce(promotion.target_stage, next_stage) AS target_stage,
       coalesce(failing, '') AS failing_gates,
       CASE WHEN (target_stage = next_stage) IS NOT TRUE THEN 'bad_transition'
            WHEN (regexp_full_match(promotion.git_commit, ' *[0-9a-fA-F]{40} *')
                  AND trim(promotion.rollback_tag, ' ') <> '' AND gate_count > 0) IS NOT TRUE THEN 'bad_request'
            WHEN failing IS NOT NULL THEN 'blocked'
            ELSE 'approved' END AS verdict
FROM requests LEFT JOIN results USING (round_id)
