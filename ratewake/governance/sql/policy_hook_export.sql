-- uses: policy_actions, contract_digests
WITH offered AS (
    SELECT dataset_id, list(struct_pack(action_id, allowed_consumer_classes, requires_ml_lineage)
                            ORDER BY list_position(['sql.read', 'lineage.emit', 'ml.train'], action_id)) AS actions
    FROM policy_actions
    GROUP BY dataset_id
), facts AS (
    SELECT *, approved_consumer_class AS approved_consumer_classes,
           'metadata_only' AS enforcement_mode, 'v1' AS schema_version
    FROM valid_contracts JOIN offered USING (dataset_id) JOIN contract_digests USING (dataset_id)
), documents AS (
    SELECT dataset_id, to_json(struct_pack(
        access_policy_hint, actions, ai_use_allowed, approved_consumer_classes, asset_key, contract_sha256,
        dataset_id, enforcement_mode, human_oversight_required, intended_uses, model_lineage_required,
        prohibited_uses, risk_tier, schema_version)) AS utf8_json
    FROM facts
)
SELECT *, sha256(hook_json) AS hook_sha256 FROM (SELECT dataset_id, ${ascii_json} AS hook_json FROM documents)
