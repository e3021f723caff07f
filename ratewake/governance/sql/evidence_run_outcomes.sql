-- uses: lineage_join
SELECT run_id, count(g.asset_key) AS governed_count, count(l.outcome) AS pending_count,
       count(*) FILTER (l.outcome = 'ok') AS ready_count,
       CASE WHEN verdict <> 'ok' THEN 'unusable_run'
            WHEN governed_count = 0 THEN 'no_governed_assets'
            WHEN pending_count = 0 THEN 'already_emitted'
            WHEN ready_count = pending_count THEN 'ready'
            ELSE 'blocked' END AS outcome
FROM run_payload_parse
LEFT JOIN governed_outputs g USING (run_id)
LEFT JOIN lineage_join l USING (run_id, dataset_id)
GROUP BY run_id, verdict
