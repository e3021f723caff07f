-- uses: upstream_closure
WITH ids(id) AS (
    SELECT dataset_id FROM dataset_contracts WHERE dataset_id IS NOT NULL UNION SELECT upstream_id FROM upstream_closure
)
SELECT id AS dataset_id, count(DISTINCT u.dataset_id) AS dependent_count,
       count(DISTINCT u.dataset_id) FILTER (depth = 1) AS direct_count,
       count(DISTINCT u.dataset_id) FILTER (layer = 'gold') AS gold_count,
       count(DISTINCT nullif(owner_team, '')) AS team_count, coalesce(max(depth), 0) AS max_depth
FROM ids
LEFT JOIN upstream_closure u ON upstream_id = id AND u.dataset_id <> id
LEFT JOIN dataset_contracts c ON c.dataset_id = u.dataset_id
GROUP BY id
