-- uses: replayed_runs
SELECT detail_id, build_id, c.entity_type, c.entity_id, c.procedure_id, c.setting_name,
    if(may_roll_back, 'rolled_back', 'refused') AS outcome, o.live_value AS value_before,
    if(r.run IS NULL, o.live_value, r.result.value) AS value_after
FROM changes c
JOIN drift_guard USING (build_id)
LEFT JOIN own_values o USING (target)
LEFT JOIN (FROM replayed_runs WHERE run = 'rollback') r USING (target)
WHERE rollback_requested
