-- uses: lineage_evidence_emit
SELECT run_id, dataset_id, manifest_path, record_sha256 FROM lineage_evidence_emit
