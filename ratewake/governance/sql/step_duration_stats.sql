-- uses: run_materializations
SELECT string_split(asset_key, '/')[-1] AS step_name, (started_at AT TIME ZONE 'UTC')::DATE AS run_day,
       count(*) AS step_count, avg(duration_ms) AS mean_ms,
       list_sort(list(duration_ms))[(count(*) * 50 + 99) // 100] AS p50_ms,
       list_sort(list(duration_ms))[(count(*) * 95 + 99) // 100] AS p95_ms,
       max(duration_ms) AS max_ms
FROM run_materializations JOIN run_payload_parse USING (run_id)
WHERE duration_ms IS NOT NULL
GROUP BY 1, 2
