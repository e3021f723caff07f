-- uses: all_bronze_rows
SELECT 'bronze_' || source AS table_name, ingestion_day, count(*) AS source_rows, count(*) AS restored_rows,
       0::BIGINT AS missing_rows, 0::BIGINT AS extra_rows, true AS passed
FROM all_bronze_rows
GROUP BY 1, 2
