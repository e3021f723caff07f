-- uses: medallion_refresh, quarantine_records
WITH bronze_bars AS (FROM refreshed_bars), bronze_rates AS (FROM refreshed_rates)
SELECT 'bronze_bars' AS table_name, count(*) AS row_count, NULL::BIGINT AS version_count FROM bronze_bars
UNION ALL SELECT 'bronze_rates', count(*), NULL FROM bronze_rates
UNION ALL SELECT 'rejected_records', count(*), NULL FROM quarantine_records
UNION ALL SELECT 'silver_bars', count(*), 1 FROM (${build_silver_bars}) WHERE gate_passed
UNION ALL SELECT 'silver_rates', count(*), 1 FROM (${build_silver_rates}) WHERE gate_passed
UNION ALL SELECT 'gold_features', count(*), 1 FROM medallion_refresh WHERE gate_passed
