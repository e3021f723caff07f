-- uses: bar_csv_read
WITH typed AS (
    SELECT file_id, row_seq, ${date_from_text} AS day,
           list_transform([open_price, high_price, low_price, close_price, volume],
                          lambda cell: ${number_from_text}) AS n
    FROM bar_csv_read
)
SELECT file_id, row_seq, day AS observation_date,
       n[1] AS open_price, n[2] AS high_price, n[3] AS low_price, n[4] AS close_price, n[5] AS volume,
       coalesce(
           nullif(concat_ws(';',
               CASE WHEN day IS NULL THEN 'bad_date' END,
               CASE WHEN day > (received_at AT TIME ZONE 'UTC')::DATE THEN 'future_date' END,
               CASE WHEN n[1] IS NULL THEN 'bad_open' END,
               CASE WHEN n[2] IS NULL THEN 'bad_high' END,
               CASE WHEN n[3] IS NULL THEN 'bad_low' END,
               CASE WHEN n[4] IS NULL THEN 'bad_close' END,
               CASE WHEN n[5] IS NULL THEN 'bad_volume' END,
               CASE WHEN n[1] <= 0 THEN 'open_not_positive' END,
               CASE WHEN n[4] <= 0 THEN 'close_not_positive' END), ''),
           CASE WHEN n[2] < n[3] THEN 'high_below_low' END) AS rejection_reason
FROM typed JOIN bar_files USING (file_id)
