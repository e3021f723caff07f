FROM bronze_bars WHERE ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
