SELECT 'bars' AS source, file_id AS delivery_id, instrument_id AS series_id, '' AS rate_type, received_at,
       (received_at AT TIME ZONE 'UTC')::DATE AS received_day, forced, csv_text AS content, 5 AS allowed_gap
FROM bar_files
UNION ALL
SELECT 'rates', payload_id, feed_id, rate_type, received_at,
       (received_at AT TIME ZONE 'UTC')::DATE, forced, payload, 180
FROM rate_payloads
