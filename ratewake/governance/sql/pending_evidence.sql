-- uses: governed_outputs
SELECT run_id, dataset_id, asset_key, manifest_path
FROM governed_outputs ANTI JOIN audit_manifests USING (manifest_path)
