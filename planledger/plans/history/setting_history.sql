-- uses: last_changes
SELECT entity_type, entity_id, procedure_id, setting_name, row_number() OVER versions AS version,
    build_id, new_value AS value, date_last_deployed AS valid_from,
    lead(date_last_deployed) OVER versions AS valid_to,
    lead(build_id) OVER versions IS NULL AS is_current,
    version = 1 OR lag(new_key) OVER versions IS NOT DISTINCT FROM old_key AS follows_previous
FROM last_changes
WHERE is_deployed
WINDOW versions AS (PARTITION BY target ORDER BY date_last_deployed NULLS FIRST, build_id)
