-- uses: effective_settings
WITH covered AS (
    SELECT entity_id, count(*) AS procedures FROM entity_universe WHERE entity_type = 6 GROUP BY ALL
)
SELECT entity_id AS plan_id, setting_name, p.value AS plan_value, count(*) AS shadowed_procedures,
    min(e.procedure_id) AS first_procedure_id, procedures AS covered_procedures
FROM effective_settings e
JOIN live_values p USING (entity_id, setting_name)
JOIN covered USING (entity_id)
WHERE e.entity_type = 6 AND p.entity_type = 2 AND source = 'treatment_client'
    AND lower(rtrim(e.value, ' ')) <> lower(rtrim(p.value, ' '))
GROUP BY ALL
