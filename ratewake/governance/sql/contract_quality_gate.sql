-- uses: valid_contracts
WITH records AS (
    SELECT 'bronze_bars' AS table_name, instrument_id AS series_id, observation_date, to_json(t)::VARCHAR AS record
    FROM bronze_bars t
    UNION ALL SELECT 'bronze_rates', feed_id, observation_date, to_json(t)::VARCHAR FROM bronze_rates t
), spaced AS (
    SELECT *, observation_date - lag(observation_date) OVER (
                  PARTITION BY table_name, series_id ORDER BY observation_date) AS gap
    FROM records
), judged AS (
    SELECT dataset_id, series_id, count(*) AS row_count, concat_ws(';',
        CASE WHEN NOT list_has_all(json_keys(any_value(record)),
                                   any_value(required_columns || coalesce(non_null_columns, [])))
             THEN 'missing_columns' END,
        CASE WHEN count(*) < any_value(min_row_count) THEN 'min_rows' END,
        CASE WHEN bool_or(list_has_any(regexp_extract_all(record, '"(\w+)":(null|NaN)', 1), non_null_columns))
             THEN 'nulls' END,
        CASE WHEN bool_or(date_column = 'observation_date' AND observation_date IS NULL) THEN 'invalid_dates' END,
        CASE WHEN bool_or(date_column = 'observation_date' AND forbid_future_dates
                          AND observation_date > DATE '2024-12-31') THEN 'future_dates' END,
        CASE WHEN bool_or(date_column = 'observation_date' AND gap > max_gap_days) THEN 'date_gap' END) AS failed_rules
    FROM valid_contracts JOIN spaced USING (table_name)
    GROUP BY 1, 2
)
SELECT *, failed_rules = '' AS passed FROM judged
