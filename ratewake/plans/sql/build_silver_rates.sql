-- uses: rates_by_kind
SELECT feed_id, observation_date, rate_pct, rate_change_bps,
       bool_and(rate_pct IS NOT NULL AND observation_date <= DATE '2024-12-31' AND coalesce(gap, 0) <= 180)
           OVER (PARTITION BY feed_id) AS gate_passed
FROM rates_by_kind
WHERE rate_kind = 'main'
