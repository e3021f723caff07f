-- uses: ingest_bars_bronze
-- Half a position puts an appended row after a stored one that ties with it.
FROM bronze_bars
UNION ALL BY NAME
SELECT * EXCLUDE (ingestion_day) REPLACE (row_seq + 0.5 AS row_seq) FROM ingest_bars_bronze
