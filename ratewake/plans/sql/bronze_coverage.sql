-- uses: all_bronze_rows
SELECT source, series_id, count(*) AS row_count,
       min(observation_date) AS first_date, max(observation_date) AS last_date,
       count(*) - count(observation_date) AS null_dates,
       count(*) FILTER (observation_date < DATE '1999-01-01' OR observation_date > DATE '2024-12-31') AS out_of_range,
       null_dates + out_of_range = 0 AS range_passed
FROM all_bronze_rows
GROUP BY 1, 2
