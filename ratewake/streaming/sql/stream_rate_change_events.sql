-- uses: rate_change_events
FROM rate_change_events
