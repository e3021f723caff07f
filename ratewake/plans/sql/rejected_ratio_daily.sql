-- uses: checked_deliveries
WITH codes AS (
    SELECT source, received_day, unnest(string_split(rejection_reason, ';')) AS code
    FROM all_delivered_rows JOIN all_deliveries USING (source, delivery_id)
), days AS (
    SELECT source, received_day, count(*) AS delivery_count,
           sum(valid_count + rejected_count)::BIGINT AS row_count, sum(rejected_count)::BIGINT AS rejected_count
    FROM checked_deliveries
    GROUP BY ALL
)
SELECT *, rejected_count / nullif(row_count, 0) AS rejected_ratio,
       (SELECT code FROM codes c WHERE c.source = days.source AND c.received_day = days.received_day
        GROUP BY code ORDER BY count(*) DESC, code LIMIT 1) AS top_reason
FROM days
