-- uses: drift_guard
-- The value of each touched target after three kinds of run, with the steps replayed one at a time.
WITH steps AS (
    SELECT unnest(['deploy', 'queue']) AS run, c.*, new_value AS value,
        row_number() OVER (ORDER BY build_id, detail_id) AS place
    FROM changes c WHERE is_pending
    UNION ALL
    SELECT unnest(if(may_roll_back, ['rollback', 'queue'], ['queue'])), c.*, old_value,
        -row_number() OVER (ORDER BY date_last_deployed NULLS FIRST, build_id, detail_id)
    FROM changes c JOIN drift_guard USING (build_id) WHERE rollback_requested
), sequences AS (
    SELECT run, target, entity_type, entity_id, procedure_id, setting_name, list(
        {value: value, build_id: build_id, needs_one: is_tier
            AND operation = 'update'} ORDER BY place
    ) AS sequence
    FROM steps LEFT JOIN live_tiers USING (entity_id, setting_name)
    WHERE NOT is_tier OR tier_id IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (sequence), list_reduce(
    [{value: live_value, build_id: NULL::BIGINT, needs_one: false}] || sequence,
    lambda now, step: if(step.needs_one AND now.value IS NULL, now, step)
) AS result
FROM sequences LEFT JOIN own_values USING (target)
