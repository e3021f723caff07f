-- uses: build_gold_features
WITH records AS (
    SELECT 'bronze_bars' AS table_name, observation_date AS day, to_json(t) AS record FROM bronze_bars t
    UNION ALL SELECT 'bronze_rates', observation_date, to_json(t) FROM bronze_rates t
    UNION ALL SELECT 'silver_bars', observation_date, to_json(t) FROM build_silver_bars t
    UNION ALL SELECT 'silver_rates', observation_date, to_json(t) FROM build_silver_rates t
    UNION ALL SELECT 'gold_features', event_date, to_json(t) FROM build_gold_features t
), texts AS (
    SELECT table_name, day, replace(record::VARCHAR, '":NaN', '":null') AS record FROM records
), declared(table_name, names) AS (
    VALUES ('bronze_bars', 'instrument_id observation_date open_price high_price low_price close_price volume '
                           || 'ingested_at source_name batch_id row_seq'),
           ('bronze_rates', 'feed_id rate_type observation_date rate_pct ingested_at source_name batch_id row_seq'),
           ('silver_bars', 'instrument_id observation_date open_price high_price low_price close_price volume '
                           || 'daily_return'),
           ('silver_rates', 'feed_id observation_date rate_pct rate_change_bps'),
           ('gold_features', 'instrument_id event_date rate_change_bps rate_level_pct is_rate_hike is_rate_cut '
                             || 'pre_close return_1d return_5d volatility_pre_5d')
)
SELECT table_name, column_name,
       count(*) FILTER (contains(record, '"' || column_name || '":null')) AS null_count,
       count(record) AS row_count, count(record) - count(DISTINCT record) AS duplicate_count,
       min(day) AS min_date, max(day) AS max_date
FROM (SELECT table_name, unnest(string_split(names, ' ')) AS column_name FROM declared)
LEFT JOIN texts USING (table_name)
GROUP BY 1, 2
