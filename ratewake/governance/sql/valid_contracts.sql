-- uses: contract_registry_validate
SELECT *, physical_location.*, quality_rules.*, ai_governance.*,
       concat_ws('.', physical_location.catalog_name, physical_location.schema_name, physical_location.table_name)
           AS table_id
FROM dataset_contracts
WHERE file_name IN (SELECT file_name FROM contract_registry_validate WHERE is_valid)
