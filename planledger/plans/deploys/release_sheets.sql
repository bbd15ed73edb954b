-- uses: validate_import, requested_settings, own_values
SELECT entity_type, entity_id, procedure_id, setting_name, live_key AS value_before,
    lower(rtrim(new_value, ' ')) AS value_after, sheet_id
FROM requested_settings
SEMI JOIN import_sheets USING (sheet_id)
ANTI JOIN validate_import USING (sheet_id)
LEFT JOIN live_tiers USING (entity_id, setting_name)
LEFT JOIN own_values
    ON target = concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name)
WHERE tier_id IS NOT NULL OR NOT starts_with(setting_name, 'static_tier_')
QUALIFY value_before IS DISTINCT FROM value_after AND row_number() OVER (
    PARTITION BY entity_type, entity_id, procedure_id, setting_name ORDER BY sheet_id DESC,
    row_id DESC
) = 1
