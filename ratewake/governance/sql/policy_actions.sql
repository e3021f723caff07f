-- uses: valid_contracts
SELECT dataset_id, unnest(['sql.read', 'lineage.emit']) AS action_id,
       approved_consumer_class AS allowed_consumer_classes, false AS requires_ml_lineage
FROM valid_contracts
UNION ALL
SELECT dataset_id, 'ml.train',
       CASE WHEN list_has_any(approved_consumer_class, ['internal_ml', 'internal_analytics'])
            THEN list_filter(approved_consumer_class, lambda class: class IN ('internal_ml', 'internal_analytics'))
            ELSE ['internal_ml'] END,
       model_lineage_required
FROM valid_contracts
WHERE ai_use_allowed
