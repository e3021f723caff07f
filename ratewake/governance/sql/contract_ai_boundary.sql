WITH fields AS (
    SELECT file_name, ai_governance.* FROM dataset_contracts
), found AS (
    SELECT file_name, unnest(
        CASE WHEN ai_use_allowed IS NULL OR risk_tier IS NULL OR intended_uses IS NULL OR prohibited_uses IS NULL
                  OR human_oversight_required IS NULL OR model_lineage_required IS NULL
                  OR list_count(intended_uses || prohibited_uses) < len(intended_uses || prohibited_uses)
             THEN ['incomplete']
             ELSE [CASE WHEN risk_tier NOT IN ('not_applicable', 'limited_risk', 'high_risk') THEN 'unknown_tier' END,
                   CASE WHEN len(prohibited_uses) = 0 THEN 'no_prohibited_use' END,
                   CASE WHEN list_unique(intended_uses) < len(intended_uses)
                          OR list_unique(prohibited_uses) < len(prohibited_uses) THEN 'repeated_use' END,
                   CASE WHEN NOT ai_use_allowed AND risk_tier <> 'not_applicable' THEN 'tier_without_ai' END,
                   CASE WHEN NOT ai_use_allowed AND len(intended_uses) > 0 THEN 'uses_without_ai' END,
                   CASE WHEN NOT ai_use_allowed AND model_lineage_required THEN 'lineage_without_ai' END,
                   CASE WHEN ai_use_allowed AND risk_tier = 'not_applicable' THEN 'ai_without_tier' END,
                   CASE WHEN ai_use_allowed AND len(intended_uses) = 0 THEN 'ai_without_uses' END,
                   CASE WHEN ai_use_allowed AND NOT model_lineage_required THEN 'ai_without_lineage' END]
        END) AS finding
    FROM fields
)
FROM found WHERE finding IS NOT NULL
