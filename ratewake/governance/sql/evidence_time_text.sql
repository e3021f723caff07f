-- An expression: the timestamp `instant` as evidence records write it.
replace(strftime(instant AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') || 'Z'
