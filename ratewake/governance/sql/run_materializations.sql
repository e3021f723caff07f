-- uses: run_payload_parse
WITH reported AS (
    SELECT run_id, unnest(assets) AS asset, generate_subscripts(assets, 1)::INT AS step_no
    FROM run_documents JOIN run_payload_parse USING (run_id)
    WHERE verdict = 'ok'
), steps AS (
    SELECT run_id, array_to_string(json_extract_string(asset, '$.assetKey.path[*]'), '/') AS asset_key, step_no,
           json_extract(asset, '$.metadataEntries[*]') AS entries
    FROM reported
), labels AS (
    SELECT run_id, step_no, place, entry ->> '$.label' AS label, entry ->> '$.text' AS text
    FROM (SELECT run_id, step_no, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM steps)
    WHERE json_type(entry, '$.text') = 'VARCHAR'
), texts AS (
    SELECT run_id, asset_key, step_no,
           arg_max(text, place) FILTER (label = 'snapshot_id') AS snapshot_text,
           arg_max(text, place) FILTER (label = 'row_count') AS rows_text,
           arg_max(text, place) FILTER (label = 'duration_ms') AS duration_text,
           arg_max(text, place) FILTER (label = 'check_passed') AS check_text
    FROM steps LEFT JOIN labels USING (run_id, step_no)
    GROUP BY 1, 2, 3
)
SELECT run_id, asset_key, step_no, nullif(snapshot_text, '') AS snapshot_id,
       CASE WHEN regexp_full_match(rows_text, '[0-9]{1,15}') THEN rows_text::BIGINT END AS row_count,
       CASE WHEN regexp_full_match(duration_text, '[0-9]{1,15}') THEN duration_text::BIGINT END AS duration_ms,
       CASE check_text WHEN 'true' THEN true WHEN 'false' THEN false END AS check_passed
FROM texts
QUALIFY row_number() OVER (PARTITION BY run_id, asset_key ORDER BY step_no) = 1
