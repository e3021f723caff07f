-- uses: bar_row_validation, rate_row_validation
SELECT 'bars' AS source, file_id AS delivery_id, row_seq, observation_date, rejection_reason FROM bar_row_validation
UNION ALL
SELECT 'rates', payload_id, row_seq, observation_date, rejection_reason FROM rate_row_validation
