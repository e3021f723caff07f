-- uses: slo_results
SELECT * EXCLUDE (service_no) FROM slo_results
