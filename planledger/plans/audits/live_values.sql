-- uses: setting_rows, live_amounts
SELECT entity_type, entity_id, procedure_id, setting_name, setting_value AS value,
    value_id AS source_id
FROM setting_rows
QUALIFY setting_value IS NOT NULL AND row_number() OVER (
    PARTITION BY entity_type, entity_id, procedure_id, setting_name ORDER BY value_id DESC
) = 1
UNION ALL
SELECT 6, entity_id, procedure_id, setting_name, amount::VARCHAR, amount_id FROM live_amounts
