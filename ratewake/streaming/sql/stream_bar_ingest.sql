-- uses: checked_deliveries
SELECT file_id AS batch_id, row_seq, instrument_id, observation_date,
       open_price, high_price, low_price, close_price, volume, received_at AS ingested_at
FROM bar_row_validation JOIN bar_files USING (file_id)
WHERE rejection_reason IS NULL
  AND file_id IN (SELECT delivery_id FROM checked_deliveries WHERE source = 'bars' AND status = 'ok')
