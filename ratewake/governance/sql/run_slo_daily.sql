-- uses: run_materializations
WITH finished AS (
    SELECT run_id, product_id, (started_at AT TIME ZONE 'UTC')::DATE AS run_day, status,
           CASE WHEN ended_at >= started_at THEN (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 END AS latency
    FROM run_payload_parse JOIN run_documents USING (run_id)
    WHERE started_at IS NOT NULL AND status IN ('SUCCESS', 'FAILURE', 'CANCELED')
), checks AS (
    SELECT run_id, count(check_passed) AS checked, count(*) FILTER (check_passed) AS passed
    FROM run_materializations
    GROUP BY run_id
), days AS (
    SELECT product_id, run_day, count(*) AS run_count, count(*) FILTER (status = 'SUCCESS') / count(*) AS success_rate,
           sum(passed) / nullif(sum(checked), 0) AS check_pass_rate,
           avg(latency) AS mean_latency_s, max(latency) AS max_latency_s
    FROM finished LEFT JOIN checks USING (run_id)
    GROUP BY 1, 2
)
SELECT *, (run_day - (SELECT max(f.run_day) FROM finished f
                      WHERE f.product_id IS NOT DISTINCT FROM days.product_id
                        AND f.status = 'SUCCESS' AND f.run_day <= days.run_day))::INT AS days_since_success
FROM days
