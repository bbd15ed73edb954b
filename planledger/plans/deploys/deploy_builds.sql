-- uses: replayed_runs
SELECT entity_type, entity_id, procedure_id, setting_name, result.value AS value,
    result.build_id AS last_build_id
FROM replayed_runs
WHERE run = 'deploy' AND result.value IS NOT NULL
    AND (setting_name SIMILAR TO 'static_tier_[123]' OR length(concat(procedure_id)) < 19)
UNION ALL
SELECT entity_type, entity_id, procedure_id, setting_name, value, NULL
FROM live_values
WHERE concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name)
    NOT IN (SELECT target FROM replayed_runs WHERE run = 'deploy')
