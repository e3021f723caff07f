-- uses: build_gold_features
SELECT instrument_id, count(event_date) AS row_count, row_count >= 10 AS min_rows_passed,
       max(event_date) AS latest_event_date, (DATE '2024-12-31' - latest_event_date)::INT AS age_days,
       coalesce(age_days BETWEEN 0 AND 180, false) AS freshness_passed
FROM instruments LEFT JOIN build_gold_features USING (instrument_id)
GROUP BY instrument_id
