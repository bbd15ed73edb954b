-- uses: changes
WITH net AS (
    SELECT entity_type, entity_id, procedure_id, setting_name,
        first(old_value ORDER BY build_id, detail_id) AS old_value,
        last(new_value ORDER BY build_id, detail_id) AS new_value,
        max(build_id) AS last_build_id, count(*) AS changes, count(DISTINCT build_id) AS build_count
    FROM changes WHERE is_pending GROUP BY ALL
)
SELECT entity_type, entity_id, procedure_id, setting_name, old_value, new_value,
    CASE WHEN lower(rtrim(new_value, ' ')) IS NOT DISTINCT FROM lower(rtrim(old_value, ' '))
        THEN 'none'
        WHEN new_value IS NULL THEN 'delete' WHEN old_value IS NULL THEN 'insert'
        ELSE 'update' END AS operation,
    last_build_id, changes, build_count
FROM net
