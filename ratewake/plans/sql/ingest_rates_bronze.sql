-- uses: delivery_verdicts
SELECT payload_id AS batch_id, row_seq, feed_id, rate_type, observation_date, rate_pct, received_at AS ingested_at,
       (received_at AT TIME ZONE 'UTC')::DATE AS ingestion_day, 'RATE_FEED' AS source_name
FROM rate_row_validation JOIN rate_payloads USING (payload_id)
WHERE rejection_reason IS NULL
  AND payload_id IN (SELECT delivery_id FROM delivery_verdicts WHERE source = 'rates' AND status = 'ok')
