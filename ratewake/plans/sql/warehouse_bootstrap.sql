FROM (VALUES ('bronze', 'bronze_bars', (SELECT count(*) FROM bronze_bars), 'ingestion_day'),
             ('bronze', 'bronze_rates', (SELECT count(*) FROM bronze_rates), 'ingestion_day'),
             ('bronze', 'rejected_records', 0, NULL),
             ('silver', 'silver_bars', 0, NULL),
             ('silver', 'silver_rates', 0, NULL),
             ('gold', 'gold_features', 0, NULL)) AS found(layer, table_name, row_count, partition_column)
