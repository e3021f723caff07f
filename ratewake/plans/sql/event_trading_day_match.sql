-- uses: anchored_events
SELECT instrument_id, event_date, observation_date AS trading_date,
       (observation_date - event_date)::INT AS lag_days, outcome
FROM anchored_events
WHERE rate_kind = 'main'
