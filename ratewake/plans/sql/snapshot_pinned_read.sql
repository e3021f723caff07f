-- uses: mid_year_silver_bars, build_silver_bars
SELECT 'pinned' AS read_as, instrument_id, observation_date, close_price, daily_return FROM mid_year_silver_bars
UNION ALL
SELECT 'current', instrument_id, observation_date, close_price, daily_return FROM build_silver_bars WHERE gate_passed
