-- uses: rates_by_kind, bars_with_neighbours
WITH events AS (
    SELECT rate_kind, instrument_id, feed_id, observation_date AS event_date, rate_change_bps, rate_pct
    FROM rates_by_kind JOIN instruments USING (feed_id)
    WHERE rate_change_bps <> 0
)
SELECT e.*, b.* EXCLUDE (instrument_id),
       CASE WHEN b.observation_date IS NULL THEN 'no_trading_day'
            WHEN len(earlier) < 5 THEN 'short_before'
            WHEN len(later) < 5 THEN 'short_after'
            ELSE 'kept' END AS outcome
FROM events e
LEFT JOIN bars_with_neighbours b
       ON b.instrument_id = e.instrument_id AND b.observation_date BETWEEN event_date AND event_date + 3
QUALIFY row_number() OVER (PARTITION BY rate_kind, e.instrument_id, event_date ORDER BY b.observation_date) = 1
