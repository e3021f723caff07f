-- uses: build_silver_bars, build_silver_rates
WITH days AS (
    SELECT 'bars' AS source, instrument_id AS series_id, observation_date, 5 AS allowed FROM build_silver_bars
    UNION ALL SELECT 'rates', feed_id, observation_date, 180 FROM build_silver_rates
)
SELECT source, series_id, observation_date AS gap_start,
       lead(observation_date) OVER (PARTITION BY source, series_id ORDER BY observation_date) AS gap_end,
       (gap_end - gap_start)::INT AS gap_days
FROM days
QUALIFY gap_days > allowed
