-- uses: build_silver_rates
SELECT feed_id, observation_date AS event_date, rate_pct, rate_change_bps,
       CASE WHEN rate_change_bps > 0 THEN 'hike' ELSE 'cut' END AS direction
FROM build_silver_rates
WHERE rate_change_bps <> 0
