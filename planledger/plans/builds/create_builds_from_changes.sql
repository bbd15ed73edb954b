-- uses: current_settings
WITH renewals AS (
    SELECT build_id AS source_build_id,
        (SELECT max(build_id) FROM builds) + row_number() OVER (ORDER BY build_id) AS new_id
    FROM builds WHERE NOT is_deployed AND date_last_rolled_back IS NULL
)
SELECT DISTINCT new_id AS build_id, source_build_id, c.entity_type, c.entity_id,
    coalesce(c.procedure_id, -1) AS procedure_id, c.setting_name,
    coalesce(new_value, 'NO_VALUE') AS new_value, current_value AS old_value
FROM changes c
JOIN current_settings USING (detail_id)
JOIN renewals ON source_build_id = c.build_id
WHERE would_change
