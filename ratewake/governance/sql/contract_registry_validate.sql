-- uses: contract_ai_boundary
WITH judged AS (
    SELECT file_name, dataset_id, concat_ws(';',
        CASE WHEN regexp_full_match(dataset_id, '[a-z][a-z0-9_]*[.][a-z][a-z0-9_]*') IS NOT TRUE THEN 'bad_id' END,
        CASE WHEN count(dataset_id) OVER (PARTITION BY dataset_id) > 1 THEN 'duplicate_id' END,
        CASE WHEN (owner_team <> '' AND business_purpose <> '' AND refresh_sla <> '' AND quality_class <> ''
                   AND retention <> '' AND classification <> '' AND source_of_truth <> ''
                   AND access_policy_hint <> '' AND asset_key <> ''
                   AND len(consumers) > 0 AND len(approved_consumer_class) > 0
                   AND (catalog_name || schema_name || table_name) IS NOT NULL) IS NOT TRUE THEN 'missing_field' END,
        CASE WHEN list_unique(consumers) < len(consumers)
               OR list_unique(approved_consumer_class) < len(approved_consumer_class)
               OR list_unique(upstream_dataset_ids) < len(upstream_dataset_ids) THEN 'bad_list' END,
        CASE WHEN (layer IN ('bronze', 'silver', 'gold')) IS NOT TRUE THEN 'bad_layer' END,
        CASE WHEN layer = 'bronze' AND len(upstream_dataset_ids) > 0
               OR layer IN ('silver', 'gold') AND coalesce(len(upstream_dataset_ids), 0) = 0 THEN 'bad_lineage' END,
        CASE WHEN coalesce(len(required_columns), 0) = 0
               OR list_count(required_columns) < len(required_columns)
               OR list_count(non_null_columns) < len(non_null_columns)
               OR coalesce(min_row_count, -1) < 0 OR max_gap_days < 1
               OR date_column IS NULL AND (max_gap_days IS NOT NULL OR forbid_future_dates)
             THEN 'bad_quality_rules' END,
        CASE WHEN file_name IN (SELECT file_name FROM contract_ai_boundary) THEN 'bad_ai_governance' END,
        CASE WHEN len(extra_keys) > 0 THEN 'unknown_field' END) AS violations
    FROM (SELECT *, physical_location.*, quality_rules.* FROM dataset_contracts)
)
SELECT file_name, dataset_id, violations = '' AS is_valid, violations FROM judged
