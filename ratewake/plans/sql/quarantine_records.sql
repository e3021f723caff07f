-- uses: delivery_verdicts
WITH raw AS (
    SELECT 'bars' AS source, file_id AS delivery_id, row_seq,
           to_json(struct_pack(observation_date, open_price, high_price, low_price, close_price, volume)) AS payload
    FROM bar_csv_read
    UNION ALL
    SELECT 'rates', payload_id, row_seq, to_json(struct_pack(observation_date, rate_pct)) FROM rate_payload_flatten
)
SELECT source, delivery_id, row_seq, rejection_reason, payload::VARCHAR AS payload, received_at AS ingested_at
FROM all_delivered_rows
JOIN raw USING (source, delivery_id, row_seq)
JOIN all_deliveries USING (source, delivery_id)
JOIN delivery_verdicts USING (source, delivery_id)
WHERE rejection_reason IS NOT NULL AND status <> 'skipped'
