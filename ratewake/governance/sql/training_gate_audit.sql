-- uses: policy_actions
SELECT tracking_id, dataset_id, coalesce(e.consumer_class, 'internal_ml') AS consumer_class,
       CASE WHEN file_name IS NULL THEN 'no_contract'
            WHEN NOT ai_use_allowed THEN 'ai_not_allowed'
            WHEN NOT list_contains(allowed_consumer_classes, coalesce(e.consumer_class, 'internal_ml')) THEN 'denied'
            ELSE 'allowed' END AS verdict
FROM experiment_runs e
LEFT JOIN valid_contracts USING (dataset_id)
LEFT JOIN (FROM policy_actions WHERE action_id = 'ml.train') USING (dataset_id)
