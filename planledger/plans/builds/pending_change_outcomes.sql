-- uses: changes, own_values
WITH turns AS (
    SELECT *, list({value: new_value, needs_one: is_tier AND operation = 'update'}) OVER (
        PARTITION BY target ORDER BY build_id, detail_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS earlier
    FROM changes WHERE is_pending
)
SELECT detail_id, build_id, entity_type, entity_id, procedure_id, setting_name, new_value,
    CASE WHEN NOT is_tier OR tier_id IS NOT NULL THEN list_reduce(
        list_concat([{value: live_value, needs_one: false}], earlier),
        lambda now, step: if(step.needs_one AND now.value IS NULL, now, step)
    ).value END AS found_value,
    CASE
        WHEN is_tier AND tier_id IS NULL THEN 'no_live_tier'
        WHEN is_tier AND operation = 'update' AND found_value IS NULL THEN 'nothing_to_update'
        WHEN new_key IS NOT DISTINCT FROM lower(rtrim(found_value, ' ')) THEN 'already_set'
        ELSE 'applied' END AS outcome
FROM turns LEFT JOIN own_values USING (target) LEFT JOIN live_tiers USING (entity_id, setting_name)
