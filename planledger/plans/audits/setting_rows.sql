-- uses: code_procedures
SELECT v.*, CASE WHEN entity_type IN (5, 6) THEN c.procedure_id END AS procedure_id, setting_name
FROM setting_values v
JOIN setting_definitions USING (setting_id)
LEFT JOIN code_procedures c USING (treatment_code)
WHERE setting_group = 'configuration' AND NOT regexp_full_match(setting_name, 'static_tier_[123]')
    AND (entity_type IN (1, 2) OR entity_type IN (5, 6) AND c.procedure_id IS NOT NULL)
