-- uses: all_deliveries, all_delivered_rows
WITH spaced AS (
    SELECT source, delivery_id, rejection_reason IS NULL AS is_valid,
           observation_date - lag(observation_date) OVER (
               PARTITION BY source, delivery_id, rejection_reason IS NULL ORDER BY observation_date) AS gap
    FROM all_delivered_rows
), counted AS (
    SELECT source, delivery_id, series_id, rate_type, received_at, received_day, forced, allowed_gap,
           count(*) FILTER (is_valid) AS valid_count,
           count(*) FILTER (NOT is_valid) AS rejected_count,
           nullif(max(gap) FILTER (is_valid), 0)::INT AS max_gap_days
    FROM all_deliveries LEFT JOIN spaced USING (source, delivery_id)
    GROUP BY ALL
)
SELECT *, CASE WHEN valid_count = 0 THEN 'no_valid_rows'
               WHEN max_gap_days > allowed_gap THEN 'date_gap'
               ELSE 'ok' END AS status
FROM counted
