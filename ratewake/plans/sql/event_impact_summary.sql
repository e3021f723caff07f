-- uses: build_gold_features
SELECT coalesce(kind, 'unknown') AS kind, year(event_date)::INT AS event_year,
       CASE WHEN is_rate_hike THEN 'hike' ELSE 'cut' END AS direction,
       count(*) AS event_count, count(DISTINCT instrument_id) AS instrument_count,
       avg(rate_change_bps) AS mean_change_bps, avg(return_1d) AS mean_return_1d, avg(return_5d) AS mean_return_5d,
       avg(volatility_pre_5d) AS mean_volatility, stddev_samp(return_1d) AS stddev_return_1d,
       count(*) FILTER (return_1d > 0) / nullif(count(return_1d), 0) AS up_share
FROM build_gold_features JOIN instruments USING (instrument_id)
GROUP BY 1, 2, 3
