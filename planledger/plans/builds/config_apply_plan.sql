-- uses: changes, own_values, procedure_catalog
SELECT detail_id, build_id, entity_type, entity_id,
    if(entity_type IN (1, 5), external_key, entity_id::VARCHAR) AS target_key,
    treatment_code, setting_name, group_key, category_name, new_value, old_value, live_value,
    ticket AS reason,
    row_number() OVER (
        PARTITION BY build_id ORDER BY entity_type, entity_id, treatment_code NULLS FIRST,
            group_key NULLS FIRST, setting_name, detail_id
    ) AS step,
    row_number() OVER (
        PARTITION BY build_id
        ORDER BY entity_type DESC, entity_id, procedure_id NULLS FIRST, setting_name, detail_id
    ) AS step_specific_first
FROM changes
JOIN setting_definitions USING (setting_name)
LEFT JOIN procedure_catalog USING (procedure_id)
LEFT JOIN own_values USING (target)
LEFT JOIN client_accounts ON client_id = entity_id
WHERE NOT is_tier
