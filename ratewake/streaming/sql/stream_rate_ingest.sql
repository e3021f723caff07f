-- uses: checked_deliveries
SELECT payload_id AS batch_id, row_seq, feed_id, rate_type, observation_date, rate_pct, received_at AS ingested_at
FROM rate_row_validation JOIN rate_payloads USING (payload_id)
WHERE rejection_reason IS NULL
  AND payload_id IN (SELECT delivery_id FROM checked_deliveries WHERE source = 'rates' AND status = 'ok')
