-- uses: all_deliveries
SELECT source, delivery_id, sha256(coalesce(content, '')) AS content_sha256,
       CASE WHEN row_number() OVER day = 1 THEN 'first'
            WHEN lag(coalesce(content, '')) OVER day = coalesce(content, '') THEN 'skip'
            ELSE 'changed' END AS decision
FROM all_deliveries
WINDOW day AS (PARTITION BY source, series_id, rate_type, received_day ORDER BY received_at, delivery_id)
