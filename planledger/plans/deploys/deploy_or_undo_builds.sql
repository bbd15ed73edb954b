-- uses: replayed_runs
SELECT entity_type, entity_id, procedure_id, setting_name, live_value AS value_before,
    result.value AS value_after,
    CASE WHEN live_value IS NULL THEN 'insert' WHEN result.value IS NULL THEN 'delete'
        ELSE 'update' END AS net_operation
FROM replayed_runs
WHERE run = 'queue' AND live_key IS DISTINCT FROM lower(rtrim(result.value, ' '))
