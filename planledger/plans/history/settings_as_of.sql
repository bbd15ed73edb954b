-- uses: changes, live_values
WITH undone AS (
    FROM changes WHERE is_deployed AND date_last_deployed > TIMESTAMP '2024-01-01'
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY date_last_deployed, build_id,
    detail_id) = 1
)
SELECT entity_type, entity_id, procedure_id, setting_name, old_value AS value,
    build_id AS undone_build_id
FROM undone WHERE old_value IS NOT NULL
UNION ALL
SELECT entity_type, entity_id, procedure_id, setting_name, value, NULL
FROM live_values
WHERE concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name)
    NOT IN (SELECT target FROM undone)
