-- uses: procedure_catalog
SELECT build_id,
    [
        'client', 'plan', 'employer', 'employer_group', 'treatment_client', 'treatment_plan',
        'treatment_employer', 'treatment_employer_group', 'default'
    ][entity_type] AS entity_type_name,
    entity_id, lower(rtrim(d.entity_name, ' ')) AS entity_name,
    category_code, treatment_code, treatment_name, count(*) AS change_count
FROM build_details d
JOIN setting_definitions USING (setting_id)
LEFT JOIN procedure_catalog USING (procedure_id)
WHERE entity_type BETWEEN 1 AND 9
GROUP BY ALL
