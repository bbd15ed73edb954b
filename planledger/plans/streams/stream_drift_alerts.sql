-- uses: setting_rows, changes
SELECT value_id, w.entity_type, w.entity_id, w.procedure_id, w.setting_name, date_modified,
    build_id,
    new_value AS expected_value, setting_value AS written_value
FROM setting_rows w
JOIN changes
    ON target = concat(w.entity_type, '/', w.entity_id, '/', w.procedure_id, '/', w.setting_name)
WHERE is_deployed AND date_last_deployed <= date_modified
QUALIFY new_key IS DISTINCT FROM lower(rtrim(setting_value, ' ')) AND row_number() OVER (
    PARTITION BY value_id ORDER BY date_last_deployed DESC, build_id DESC, detail_id DESC
) = 1
