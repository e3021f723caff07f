-- uses: build_gold_features
WITH dated AS (
    SELECT 'bronze_bars' AS table_name, observation_date AS day FROM bronze_bars
    UNION ALL SELECT 'bronze_rates', observation_date FROM bronze_rates
    UNION ALL SELECT 'silver_bars', observation_date FROM build_silver_bars WHERE gate_passed
    UNION ALL SELECT 'silver_rates', observation_date FROM build_silver_rates WHERE gate_passed
    UNION ALL SELECT 'gold_features', event_date FROM build_gold_features WHERE gate_passed
)
SELECT year(day)::INT AS year, table_name, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM dated
GROUP BY 1, 2
