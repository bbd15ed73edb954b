-- uses: changes, requested_settings, own_values, level_chains
-- Today's effective value and its source for every target that a build or a sheet names.
WITH targets AS (
    SELECT entity_type, entity_id, procedure_id, setting_name FROM changes
    UNION SELECT entity_type, entity_id, procedure_id, setting_name FROM requested_settings
), strongest AS (
    SELECT entity_type, entity_id, procedure_id, setting_name, arg_min(live_value, rank) AS value,
        arg_min(supplier_name, rank) FILTER (live_value IS NOT NULL) AS supplier_name
    FROM targets
    JOIN level_chains USING (entity_type)
    LEFT JOIN benefit_plans ON plan_id = entity_id
    LEFT JOIN own_values ON target = concat(
        supplier, '/', if(supplier IN (1, 5) AND entity_type IN (2, 6), client_id, entity_id), '/',
        if(supplier IN (5, 6), procedure_id, NULL), '/', setting_name
    )
    GROUP BY ALL
)
SELECT concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name) AS target,
    CASE WHEN NOT regexp_full_match(setting_name, 'static_tier_[123]')
        THEN coalesce(supplier_name, 'default')
        WHEN value IS NOT NULL THEN 'amount' WHEN tier_id IS NOT NULL THEN 'no_amount'
        ELSE 'no_tier' END AS source,
    CASE source WHEN 'default' THEN default_value WHEN 'no_amount' THEN 'NO_VALUE'
        ELSE value END AS current_value
FROM strongest
LEFT JOIN setting_definitions USING (setting_name)
LEFT JOIN live_tiers USING (entity_id, setting_name)
