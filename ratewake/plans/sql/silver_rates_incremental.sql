-- uses: rates_by_kind
SELECT feed_id, observation_date, rate_pct, rate_change_bps, is_filled FROM rates_by_kind WHERE rate_kind = 'main'
