-- uses: changes, own_values
SELECT entity_type, entity_id, procedure_id, setting_name, build_id, new_value AS expected_value,
    live_value,
    CASE WHEN live_value IS NULL THEN 'missing' WHEN new_value IS NULL THEN 'reappeared'
        ELSE 'edited' END AS finding
FROM changes LEFT JOIN own_values USING (target)
WHERE is_deployed
QUALIFY new_key IS DISTINCT FROM live_key AND row_number() OVER (
    PARTITION BY target ORDER BY date_last_deployed DESC NULLS LAST, build_id DESC, detail_id DESC
) = 1
