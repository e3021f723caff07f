-- uses: promotion_evidence, operational_evidence, run_materializations, rollback_drill_evidence
WITH requests AS (
    SELECT DISTINCT round_id, product_id, checked_at, trim(promotion.rollback_tag, ' ') AS tag
    FROM health_rounds
    WHERE promotion IS NOT NULL
), backed AS (
    SELECT round_id, product_id,
           (SELECT arg_max(run_id, (fetched_at, run_id)) FROM run_payloads r JOIN run_payload_parse USING (run_id)
            WHERE r.product_id = q.product_id AND fetched_at <= checked_at AND status IS DISTINCT FROM 'STARTED')
               AS run_id,
           (SELECT arg_max(drill_id, (drilled_at, drill_id)) FROM rollback_drills d
            WHERE d.product_id = q.product_id AND drilled_at <= checked_at
              AND trim(rollback_target_tag, ' ') = tag AND tag <> '') AS drill_id
    FROM requests q
)
SELECT round_id, backed.product_id, run_id, drill_id,
       concat_ws(';',
           CASE WHEN p.verdict <> 'approved' THEN 'promotion' END,
           CASE WHEN NOT passed THEN 'slo' END,
           CASE WHEN r.verdict IS DISTINCT FROM 'ok' THEN 'run' END,
           CASE WHEN has_failed_check THEN 'quality' END,
           CASE WHEN d.verdict IS DISTINCT FROM 'ready' THEN 'rollback' END) AS blockers,
       blockers = '' AS releasable
FROM backed
JOIN promotion_evidence p USING (round_id)
JOIN operational_evidence USING (round_id)
LEFT JOIN run_payload_parse r USING (run_id)
LEFT JOIN (SELECT run_id, bool_or(NOT check_passed) AS has_failed_check FROM run_materializations GROUP BY 1)
    USING (run_id)
LEFT JOIN rollback_drill_evidence d USING (drill_id)
