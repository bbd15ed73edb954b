-- uses: current_values
SELECT detail_id, build_id, entity_type, entity_id, procedure_id, setting_name, current_value,
    source,
    coalesce(lower(rtrim(current_value, ' ')) <> coalesce(new_key, 'no_value'), false)
        AS would_change
FROM changes JOIN current_values USING (target)
