SELECT event_type, ts::DATE AS observation_date, first(value ORDER BY ts, event_id, value) AS open_price,
       max(value) AS high_price, min(value) AS low_price, last(value ORDER BY ts, event_id, value) AS close_price,
       count(*) AS volume
FROM events
WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
GROUP BY 1, 2
