-- uses: run_documents
WITH answers AS (
    SELECT run_id, assets,
           CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
                WHEN json_array_length(document, '$.errors') > 0 THEN 'errors'
                WHEN (run ->> '$.__typename') IS DISTINCT FROM 'Run' THEN 'no_run'
                WHEN (run ->> '$.runId') IS DISTINCT FROM run_id THEN 'wrong_run' END AS bad_answer,
           CASE WHEN bad_answer IS NULL THEN run END AS found
    FROM run_documents
), facts AS (
    SELECT *, found ->> '$.jobName' AS job_name, found ->> '$.status' AS status,
           list_transform([found -> '$.startTime', found -> '$.endTime'],
               lambda seconds: CASE WHEN json_type(seconds) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                     AND floor(TRY_CAST(seconds AS DOUBLE)) BETWEEN -62135596800 AND 253402300799
                                    THEN make_timestamptz((seconds::VARCHAR::DECIMAL(24, 6) * 1000000)::BIGINT)
                               END) AS times
    FROM answers
)
SELECT run_id,
       CASE WHEN bad_answer IS NOT NULL THEN bad_answer
            WHEN status IS DISTINCT FROM 'SUCCESS' THEN 'not_success'
            WHEN list_bool_and(list_transform(assets, lambda asset: coalesce(
                     list_distinct(json_type(asset, '$.assetKey.path[*]')) = ['VARCHAR'], false))) IS NOT TRUE
            THEN 'bad_assets'
            WHEN times[1] IS NULL THEN 'no_start'
            ELSE 'ok' END AS verdict,
       job_name, status, times[1] AS started_at, times[2] AS ended_at
FROM facts
