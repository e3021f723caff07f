-- uses: build_gold_features
WITH exported(asset_key, series_id, day, gate_passed) AS (
    SELECT 'silver/bars', instrument_id, observation_date, gate_passed FROM build_silver_bars
    UNION ALL SELECT 'silver/rates', feed_id, observation_date, gate_passed FROM build_silver_rates
    UNION ALL SELECT 'gold/features', instrument_id, event_date, gate_passed FROM build_gold_features
)
SELECT asset_key, 'assets/' || asset_key || '.parquet' AS export_path, count(series_id) AS row_count,
       count(*) FILTER (gate_passed) AS passed_count, count(DISTINCT series_id) AS series_count,
       min(day) AS first_date, max(day) AS last_date
FROM (VALUES ('silver/bars'), ('silver/rates'), ('gold/features')) AS assets(asset_key)
LEFT JOIN exported USING (asset_key)
GROUP BY asset_key
