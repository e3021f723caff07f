-- uses: policy_actions
WITH requests AS (
    SELECT *, unnest(['internal_analytics', 'internal_ml', 'risk_reporting', 'external_partner', 'auditor'])
                  AS consumer_class
    FROM (SELECT dataset_id, unnest(['sql.read', 'lineage.emit', 'ml.train']) AS action_id FROM valid_contracts)
)
SELECT dataset_id, action_id, consumer_class,
       CASE WHEN allowed_consumer_classes IS NULL THEN 'unknown_action'
            WHEN list_contains(allowed_consumer_classes, consumer_class) THEN 'allowed'
            ELSE 'denied' END AS verdict
FROM requests LEFT JOIN policy_actions USING (dataset_id, action_id)
