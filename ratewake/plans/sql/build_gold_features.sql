-- uses: gold_features_by_rate_kind, build_silver_rates
SELECT g.* EXCLUDE (rate_kind),
       instrument_id IN (SELECT instrument_id FROM build_silver_bars WHERE gate_passed)
       AND feed_id IN (SELECT feed_id FROM build_silver_rates WHERE gate_passed)
       AND count(*) OVER whole >= 10
       AND count(rate_level_pct + pre_close + return_1d + return_5d) OVER whole = count(*) OVER whole AS gate_passed
FROM gold_features_by_rate_kind g JOIN instruments USING (instrument_id)
WHERE rate_kind = 'main'
WINDOW whole AS (PARTITION BY instrument_id)
