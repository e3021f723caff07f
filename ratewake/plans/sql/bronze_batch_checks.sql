-- uses: all_bronze_rows
WITH compared AS (
    SELECT *,
           observation_date - lag(observation_date) OVER (batch ORDER BY observation_date) AS gap,
           lag(observation_date IGNORE NULLS) OVER (batch ORDER BY row_seq) AS previous_date
    FROM (SELECT DISTINCT * FROM all_bronze_rows)
    WINDOW batch AS (PARTITION BY source, series_id, batch_id)
)
SELECT source, series_id, batch_id, count(*) AS row_count,
       sum(len(list_filter(numbers, lambda n: n IS NULL OR isnan(n))) + (observation_date IS NULL)::INT)::BIGINT
           AS null_count,
       count(*) FILTER (observation_date > ingestion_day) AS future_count,
       nullif(max(gap), 0)::INT AS max_gap_days,
       count(*) FILTER (observation_date <= previous_date) AS out_of_order,
       CASE WHEN null_count > 0 THEN 'nulls' WHEN future_count > 0 THEN 'future'
            WHEN max_gap_days > allowed_gap THEN 'gap' END AS failed_check
FROM compared
GROUP BY source, series_id, batch_id, allowed_gap
