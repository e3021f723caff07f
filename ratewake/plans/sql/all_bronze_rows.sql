SELECT 'bars' AS source, instrument_id AS series_id, '' AS rate_type, observation_date,
       [open_price, high_price, low_price, close_price, volume] AS numbers,
       (ingested_at AT TIME ZONE 'UTC')::DATE AS ingestion_day, batch_id, row_seq, 5 AS allowed_gap
FROM bronze_bars
UNION ALL
SELECT 'rates', feed_id, rate_type, observation_date, [rate_pct],
       (ingested_at AT TIME ZONE 'UTC')::DATE, batch_id, row_seq, 180
FROM bronze_rates
