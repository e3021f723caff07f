WITH kept AS (
    SELECT instrument_id, observation_date,
           CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
           CASE WHEN isfinite(high_price) THEN high_price END AS high_price,
           CASE WHEN isfinite(low_price) THEN low_price END AS low_price,
           CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
           CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM bronze_bars
    WHERE isodow(observation_date) <= 5
    QUALIFY row_number() OVER (
        PARTITION BY instrument_id, observation_date ORDER BY ingested_at DESC, batch_id DESC, row_seq DESC) = 1
), derived AS (
    SELECT *, round_even((close_price / nullif(lag(close_price) OVER series, 0) - 1) * 100, 4) AS daily_return,
           observation_date - lag(observation_date) OVER series AS gap
    FROM kept
    WINDOW series AS (PARTITION BY instrument_id ORDER BY observation_date)
), gates AS (
    SELECT instrument_id,
           count(*) >= 2
           AND count(open_price + high_price + low_price + close_price + volume) = count(*)
           AND max(observation_date) <= DATE '2024-12-31'
           AND coalesce(max(gap), 0) <= 5 AS gate_passed
    FROM derived
    GROUP BY instrument_id
)
SELECT * EXCLUDE (gap) FROM derived JOIN gates USING (instrument_id)
