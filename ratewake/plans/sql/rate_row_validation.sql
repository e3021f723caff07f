-- uses: rate_payload_flatten
WITH typed AS (
    SELECT payload_id, row_seq, ${date_from_text} AS day, rate_pct FROM rate_payload_flatten
)
SELECT payload_id, row_seq, day AS observation_date, rate_pct,
       nullif(concat_ws(';',
           CASE WHEN day IS NULL THEN 'bad_date' END,
           CASE WHEN day > (received_at AT TIME ZONE 'UTC')::DATE THEN 'future_date' END,
           CASE WHEN rate_pct IS NULL THEN 'bad_rate' END,
           CASE WHEN rate_pct < -5 OR rate_pct > 20 THEN 'rate_out_of_range' END), '') AS rejection_reason
FROM typed JOIN rate_payloads USING (payload_id)
