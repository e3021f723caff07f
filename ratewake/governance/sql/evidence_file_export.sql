-- uses: evidence_verify
SELECT manifest_path, CASE WHEN verdict = 'ok' THEN 'exported' ELSE verdict END AS status,
       CASE WHEN verdict = 'ok' THEN sha256(manifest) END AS file_sha256
FROM audit_manifests JOIN evidence_verify USING (manifest_path)
