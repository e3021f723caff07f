-- uses: checked_deliveries, all_bronze_rows
SELECT source, delivery_id, valid_count, rejected_count, max_gap_days,
       CASE WHEN forced IS NOT TRUE AND (
                EXISTS (FROM all_bronze_rows b
                        WHERE b.source = d.source AND b.series_id = d.series_id AND b.rate_type = d.rate_type
                          AND b.ingestion_day = d.received_day)
                OR EXISTS (FROM checked_deliveries e
                           WHERE e.source = d.source AND e.series_id = d.series_id AND e.rate_type = d.rate_type
                             AND e.received_day = d.received_day AND e.status = 'ok'
                             AND (e.received_at, e.delivery_id) < (d.received_at, d.delivery_id)))
            THEN 'skipped' ELSE status END AS status
FROM checked_deliveries d
