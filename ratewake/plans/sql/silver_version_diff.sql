-- uses: mid_year_silver_bars, build_silver_bars
WITH compared AS (
    SELECT instrument_id, observation_date,
           CASE WHEN o.gate_passed IS NULL THEN 'added' WHEN n.gate_passed IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind,
           CASE WHEN change_kind = 'changed' THEN concat_ws(',',
               CASE WHEN o.open_price IS DISTINCT FROM n.open_price THEN 'open_price' END,
               CASE WHEN o.high_price IS DISTINCT FROM n.high_price THEN 'high_price' END,
               CASE WHEN o.low_price IS DISTINCT FROM n.low_price THEN 'low_price' END,
               CASE WHEN o.close_price IS DISTINCT FROM n.close_price THEN 'close_price' END,
               CASE WHEN o.volume IS DISTINCT FROM n.volume THEN 'volume' END,
               CASE WHEN o.daily_return IS DISTINCT FROM n.daily_return THEN 'daily_return' END) END AS changed_columns,
           o.close_price AS old_close, n.close_price AS new_close
    FROM mid_year_silver_bars o
    FULL JOIN (FROM build_silver_bars WHERE gate_passed) n USING (instrument_id, observation_date)
)
FROM compared WHERE changed_columns IS DISTINCT FROM ''
