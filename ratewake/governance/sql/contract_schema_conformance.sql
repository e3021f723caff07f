-- uses: valid_contracts, numbered_snapshots
WITH compared AS (
    SELECT dataset_id, snapshot_id,
           list_filter(required_columns, lambda wanted: NOT list_contains(
               list_transform(coalesce(table_columns, []), lambda present: present.column_name), wanted)) AS missing
    FROM valid_contracts LEFT JOIN (FROM numbered_snapshots WHERE is_current) USING (table_id)
)
SELECT dataset_id, snapshot_id,
       CASE WHEN snapshot_id IS NOT NULL
            THEN coalesce(array_to_string(list_sort(list_distinct(missing)), ','), '') END AS missing_columns,
       CASE WHEN snapshot_id IS NULL THEN 'no_table' WHEN len(missing) > 0 THEN 'missing_columns'
            ELSE 'ok' END AS verdict
FROM compared
