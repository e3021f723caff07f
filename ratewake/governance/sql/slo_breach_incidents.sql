-- uses: slo_results
WITH ordered AS (
    SELECT *, count(*) FILTER (status = 'pass') OVER history AS passes_so_far,
           lead(checked_at) OVER history AS next_at, lead(status) OVER history AS next_status
    FROM slo_results JOIN (SELECT DISTINCT round_id, product_id, environment, checked_at FROM health_rounds)
        USING (round_id)
    WINDOW history AS (PARTITION BY slo_id, product_id, environment ORDER BY checked_at, round_id)
)
SELECT slo_id, arg_min(round_id, (checked_at, round_id)) AS first_round_id, product_id, environment,
       min(checked_at) AS opened_at, max(next_at) FILTER (next_status = 'pass') AS resolved_at,
       count(*) AS round_count, (epoch_us(resolved_at) - epoch_us(opened_at)) // 1000000 AS duration_s
FROM ordered
WHERE status <> 'pass'
GROUP BY slo_id, product_id, environment, passes_so_far
