-- uses: build_silver_bars
WITH latest AS (
    SELECT instrument_id, observation_date,
           CASE WHEN max(ingested_at) < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 0
                WHEN max(ingested_at) < TIMESTAMPTZ '2024-10-01 00:00:00+00' THEN 1
                ELSE 2 END AS last_increment
    FROM bronze_bars
    GROUP BY 1, 2
)
SELECT * EXCLUDE (gate_passed) FROM build_silver_bars JOIN latest USING (instrument_id, observation_date)
