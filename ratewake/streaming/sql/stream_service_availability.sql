-- uses: slo_results
SELECT date_trunc('hour', checked_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour_start, slo_id,
       count(*) FILTER (status = 'pass') AS pass_count, count(*) FILTER (status = 'fail') AS fail_count,
       count(*) FILTER (status = 'missing') AS missing_count, pass_count / count(*) AS availability
FROM slo_results JOIN (SELECT DISTINCT round_id, checked_at FROM health_rounds) USING (round_id)
GROUP BY 1, 2
