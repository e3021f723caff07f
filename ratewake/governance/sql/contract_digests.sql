-- uses: valid_contracts
WITH documents AS (
    SELECT dataset_id, to_json(struct_pack(
        access_policy_hint,
        ai_governance := struct_pack(ai_use_allowed, human_oversight_required, intended_uses,
                                     model_lineage_required, prohibited_uses, risk_tier),
        approved_consumer_class := approved_consumer_class,
        asset_key := asset_key,
        business_purpose := business_purpose,
        classification := classification,
        consumers := consumers,
        dataset_id := dataset_id,
        layer := layer,
        owner_team := owner_team,
        physical_location := physical_location,
        quality_class := quality_class,
        quality_rules := {date_column: date_column, forbid_future_dates: coalesce(forbid_future_dates, false),
                          max_gap_days: max_gap_days, min_row_count: min_row_count,
                          non_null_columns: coalesce(non_null_columns, []), required_columns: required_columns},
        refresh_sla := refresh_sla,
        retention := retention,
        source_of_truth := source_of_truth,
        upstream_dataset_ids := coalesce(upstream_dataset_ids, []))) AS utf8_json
    FROM valid_contracts
)
SELECT *, sha256(contract_json) AS contract_sha256
FROM (SELECT dataset_id, ${ascii_json} AS contract_json FROM documents)
