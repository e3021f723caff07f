-- uses: upstream_closure
WITH RECURSIVE judged AS (
    SELECT dataset_id,
           CASE WHEN bool_or(upstream_id IN (SELECT dataset_id FROM upstream_closure WHERE dataset_id = upstream_id))
                THEN 'cycle'
                WHEN bool_or(NOT is_registered) THEN 'missing_upstream'
                ELSE 'ok' END AS status
    FROM dataset_contracts LEFT JOIN upstream_closure USING (dataset_id)
    WHERE dataset_id IS NOT NULL
    GROUP BY dataset_id
), walks AS (
    SELECT dataset_id, dataset_id AS reached, 0 AS edges FROM judged WHERE status = 'ok'
    UNION
    SELECT w.dataset_id, upstream_id, edges + 1
    FROM walks w JOIN upstream_closure u ON u.dataset_id = reached AND depth = 1
)
SELECT dataset_id, status, max(edges) AS wave FROM judged LEFT JOIN walks USING (dataset_id) GROUP BY 1, 2
