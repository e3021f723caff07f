WITH listed AS (
    SELECT table_id, snapshot_id, generate_subscripts(table_columns, 1) AS place, unnest(table_columns) AS entry
    FROM table_snapshots
), defined AS (
    SELECT table_id, snapshot_id AS defined_in, entry.column_name AS name, entry.data_type,
           coalesce(entry.is_required, false) AS is_required
    FROM listed
    WHERE entry.column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_id, snapshot_id, entry.column_name ORDER BY place) = 1
), children AS (
    SELECT table_id, snapshot_id, parent_id FROM table_snapshots s
    WHERE EXISTS (FROM table_snapshots p WHERE p.table_id = s.table_id AND p.snapshot_id = s.parent_id)
), own AS (
    SELECT d.*, snapshot_id FROM children c JOIN defined d ON d.table_id = c.table_id AND defined_in = snapshot_id
), inherited AS (
    SELECT d.*, snapshot_id FROM children c JOIN defined d ON d.table_id = c.table_id AND defined_in = parent_id
)
SELECT table_id, snapshot_id,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (i.defined_in IS NULL), '') AS added,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER (o.defined_in IS NULL), '') AS removed,
       coalesce(string_agg(name, ',' ORDER BY name) FILTER ((o.defined_in || i.defined_in) IS NOT NULL), '') AS altered,
       CASE WHEN bool_and(i.defined_in IS NULL AND NOT o.is_required) THEN 'compatible' ELSE 'breaking' END AS verdict
FROM own o FULL JOIN inherited i USING (table_id, snapshot_id, name)
WHERE o.data_type IS DISTINCT FROM i.data_type OR o.is_required IS DISTINCT FROM i.is_required
GROUP BY 1, 2
