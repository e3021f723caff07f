WITH documents AS (
    SELECT payload_id, CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM rate_payloads
), series AS (
    SELECT payload_id, one.key AS series_key, one.id AS series_no, one.value -> '$.observations' AS observations
    FROM documents, json_each(document -> '$.dataSets[0].series') one
    WHERE json_type(document, '$.dataSets[0].series') = 'OBJECT'
), observations AS (
    SELECT payload_id, series_key, one.key AS place, one.value ->> '$[0]' AS cell,
           row_number() OVER (PARTITION BY payload_id ORDER BY series_no, one.id) AS row_seq
    FROM series, json_each(observations) one
    WHERE json_type(observations) = 'OBJECT'
), period_lists AS (
    SELECT payload_id, json_extract(document, '$.structure.dimensions.observation[0].values[*]') AS entries
    FROM documents
), periods AS (
    SELECT payload_id, (generate_subscripts(entries, 1) - 1)::VARCHAR AS place, unnest(entries) AS entry
    FROM period_lists
)
SELECT payload_id, row_seq::INT AS row_seq, series_key,
       CASE WHEN json_type(entry, '$.id') = 'VARCHAR' THEN nullif(entry ->> '$.id', '') END AS observation_date,
       ${number_from_text} AS rate_pct
FROM observations LEFT JOIN periods USING (payload_id, place)
