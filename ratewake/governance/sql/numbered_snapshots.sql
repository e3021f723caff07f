SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY committed_at, snapshot_id) AS version_no,
       version_no = count(*) OVER (PARTITION BY table_id) AS is_current,
       nullif(regexp_extract(metadata_location, '(?s)^s3a?://([^/]+)/+([^/].*)$', 1), '') AS bucket,
       nullif(regexp_extract(metadata_location, '(?s)^s3a?://([^/]+)/+([^/].*)$', 2), '') AS object_path
FROM table_snapshots
