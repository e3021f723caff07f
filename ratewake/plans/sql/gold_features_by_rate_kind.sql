-- uses: anchored_events
SELECT rate_kind, instrument_id, event_date, rate_change_bps, rate_pct AS rate_level_pct,
       rate_change_bps > 0 AS is_rate_hike, rate_change_bps < 0 AS is_rate_cut,
       pre_close, daily_return AS return_1d, return_5d, volatility_pre_5d
FROM anchored_events
WHERE outcome = 'kept'
