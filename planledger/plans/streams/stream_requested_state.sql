-- uses: requested_settings
SELECT entity_type, entity_id, procedure_id, setting_name, new_value, row_id, sent_at,
    count(*) OVER per_target AS requests
FROM requested_settings JOIN import_rows USING (row_id)
WINDOW per_target AS (PARTITION BY entity_type, entity_id, procedure_id, setting_name)
QUALIFY row_number() OVER (per_target ORDER BY sent_at DESC, row_id DESC) = 1
