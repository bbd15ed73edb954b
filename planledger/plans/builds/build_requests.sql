-- uses: register_builds, requested_settings
SELECT build_id, r.*, modify_key,
    concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name) AS target,
    if(entity_type IN (1, 5), client_name, plan_name) AS typed_name
FROM requested_settings r JOIN register_builds USING (sheet_id) JOIN folded_rows USING (row_id)
