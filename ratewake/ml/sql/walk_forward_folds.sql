-- uses: build_gold_features
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY event_date, instrument_id) - 1 AS row_no, count(*) OVER () AS n
    FROM build_gold_features
    WHERE gate_passed
)
SELECT instrument_id, event_date, row_no, rate_change_bps, rate_level_pct,
       is_rate_hike::INT AS is_rate_hike, is_rate_cut::INT AS is_rate_cut, volatility_pre_5d, pre_close,
       (return_1d > 0)::INT AS label, nullif(greatest(5 - (n - 1 - row_no) // (n // 6), 0), 0)::INT AS test_fold
FROM numbered
WHERE n >= 6
