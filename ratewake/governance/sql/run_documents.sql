SELECT *, document -> '$.data.runOrError' AS run,
       json_extract(document, '$.data.runOrError.assetMaterializations[*]') AS assets
FROM (SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS document FROM run_payloads)
