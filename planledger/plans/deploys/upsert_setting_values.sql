-- uses: changes, setting_rows, procedure_catalog
WITH newest AS (
    SELECT concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name) AS target,
        max(value_id) AS value_id
    FROM setting_rows GROUP BY ALL
), writes AS (
    FROM changes LEFT JOIN newest USING (target)
    WHERE is_pending AND NOT is_tier
    QUALIFY row_number() OVER (PARTITION BY target ORDER BY build_id DESC, detail_id DESC) = 1
)
SELECT value_id AS prior_id, * EXCLUDE (value_id), 'kept' AS action
FROM setting_values ANTI JOIN writes USING (value_id)
UNION ALL
SELECT value_id, v.entity_type, v.entity_id, treatment_code, setting_id, new_value,
    TIMESTAMP '2025-01-01', ticket, 'updated'
FROM setting_values v JOIN writes USING (value_id)
UNION ALL
SELECT NULL, entity_type, entity_id, coalesce(treatment_code, printf('%06d', procedure_id)),
    setting_id, new_value, TIMESTAMP '2025-01-01', ticket, 'inserted'
FROM writes JOIN setting_definitions USING (setting_name)
    LEFT JOIN procedure_catalog USING (procedure_id)
WHERE value_id IS NULL
