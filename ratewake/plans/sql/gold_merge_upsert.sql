-- uses: mid_year_bars, mid_year_rates
WITH stored AS (
    WITH bronze_bars AS (FROM mid_year_bars), bronze_rates AS (FROM mid_year_rates)
    FROM (${build_gold_features})
), updates AS (
    ${build_gold_features}
), merged AS (
    SELECT *, 'matched' AS action FROM updates SEMI JOIN stored USING (instrument_id, event_date)
    UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN stored USING (instrument_id, event_date)
    UNION ALL SELECT *, 'retained' FROM stored ANTI JOIN updates USING (instrument_id, event_date)
)
SELECT * EXCLUDE (gate_passed, action), year(event_date)::INT AS event_year, action AS merge_action FROM merged
