-- uses: all_bronze_rows
WITH seen AS (
    SELECT source, series_id, ingestion_day FROM all_bronze_rows
    UNION ALL SELECT 'bars', instrument_id, NULL FROM instruments
    UNION ALL SELECT 'rates', feed_id, NULL FROM instruments WHERE feed_id IS NOT NULL
)
SELECT source, series_id, max(ingestion_day) AS latest_day, (DATE '2024-12-17' - latest_day) * 24 AS lag_hours,
       CASE WHEN latest_day IS NULL THEN 'init' WHEN lag_hours >= 48 THEN 'stale' ELSE 'fresh' END AS decision
FROM seen
GROUP BY 1, 2
