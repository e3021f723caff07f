WITH classified AS (
    SELECT *, CASE WHEN isfinite(rate_pct) THEN rate_pct END AS observed,
           CASE WHEN rate_type ILIKE '%MRO%' OR rate_type ILIKE '%Main Refinancing Operations%' THEN 'main'
                WHEN rate_type ILIKE '%DFR%' OR rate_type ILIKE '%Deposit Facility%' THEN 'deposit'
                WHEN rate_type ILIKE '%MLF%' OR rate_type ILIKE '%Marginal Lending Facility%' THEN 'lending'
           END AS rate_kind
    FROM bronze_rates
    WHERE observation_date IS NOT NULL
), kept AS (
    SELECT feed_id, rate_kind, observation_date,
           last_value(observed IGNORE NULLS) OVER (
               PARTITION BY feed_id, rate_kind ORDER BY observation_date, ingested_at, batch_id, row_seq) AS filled,
           count(observed) OVER (PARTITION BY feed_id, rate_kind, observation_date) AS observed_that_day
    FROM classified
    WHERE rate_kind IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY feed_id, rate_kind, observation_date ORDER BY ingested_at DESC, batch_id DESC, row_seq DESC) = 1
)
SELECT feed_id, rate_kind, observation_date, filled AS rate_pct,
       round_even((filled - lag(filled) OVER series) * 100, 1) AS rate_change_bps,
       filled IS NOT NULL AND observed_that_day = 0 AS is_filled,
       observation_date - lag(observation_date) OVER series AS gap
FROM kept
WINDOW series AS (PARTITION BY feed_id, rate_kind ORDER BY observation_date)
