-- uses: anchored_events
SELECT feed_id, CASE WHEN rate_change_bps > 0 THEN 'hike' ELSE 'cut' END AS direction,
       (b.bar_no - e.bar_no)::INT AS day_offset,
       count(*) AS event_count, count(b.daily_return) AS return_count, avg(b.daily_return) AS mean_return
FROM anchored_events e
JOIN bars_with_neighbours b ON b.instrument_id = e.instrument_id AND abs(b.bar_no - e.bar_no) <= 5
WHERE rate_kind = 'main' AND outcome = 'kept'
GROUP BY 1, 2, 3
