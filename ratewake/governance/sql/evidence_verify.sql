-- uses: verified_manifests
SELECT manifest_path, verdict FROM verified_manifests
