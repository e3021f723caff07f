WITH RECURSIVE edges AS (
    SELECT DISTINCT * FROM (SELECT dataset_id, unnest(upstream_dataset_ids) AS upstream_id FROM dataset_contracts)
    WHERE dataset_id IS NOT NULL AND upstream_id IS NOT NULL
), reached(dataset_id, upstream_id, depth) USING KEY (dataset_id, upstream_id) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT r.dataset_id, e.upstream_id, r.depth + 1
    FROM reached r JOIN edges e ON e.dataset_id = r.upstream_id
    WHERE NOT EXISTS (FROM recurring.reached known
                      WHERE known.dataset_id = r.dataset_id AND known.upstream_id = e.upstream_id)
)
SELECT *, EXISTS (FROM dataset_contracts c WHERE c.dataset_id = upstream_id) AS is_registered FROM reached
