WITH rounds AS (
    SELECT DISTINCT round_id, checks,
           ['Object Store', 'Metadata DB', 'Table Catalog', 'SQL Engine', 'Experiment Tracker', 'Orchestrator',
            'Data Catalog', 'Dashboards'] AS services
    FROM health_rounds
), expected AS (
    SELECT round_id, unnest(services) AS service_name, generate_subscripts(services, 1) AS service_no FROM rounds
), executed AS (
    SELECT round_id, entry.service_name, entry, place
    FROM (SELECT round_id, unnest(checks) AS entry, generate_subscripts(checks, 1) AS place FROM rounds)
    QUALIFY row_number() OVER (PARTITION BY round_id, entry.service_name ORDER BY place DESC) = 1
)
SELECT round_id, 'platform.' || replace(lower(service_name), ' ', '_') || '.availability' AS slo_id, service_name,
       CASE WHEN place IS NULL THEN 'missing' WHEN entry.status = 'PASS' THEN 'pass' ELSE 'fail' END AS status,
       CASE WHEN place IS NULL THEN 'Service check was not executed' ELSE entry.detail END AS detail, service_no
FROM expected LEFT JOIN executed USING (round_id, service_name)
