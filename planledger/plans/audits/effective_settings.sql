-- uses: entity_universe, own_values, level_chains
WITH targets AS (
    SELECT *, unnest([
        'show_incentives', 'provider_type',
        'minimum_incentive_amount', 'maximum_incentive_amount', 'percentage_of_savings'
    ]) AS setting_name
    FROM entity_universe
)
SELECT entity_type, entity_id, procedure_id, setting_name,
    coalesce(arg_min(live_value, rank), any_value(default_value)) AS value,
    coalesce(arg_min(supplier_name, rank) FILTER (live_value IS NOT NULL), 'default') AS source
FROM targets
JOIN level_chains USING (entity_type)
LEFT JOIN setting_definitions USING (setting_name)
LEFT JOIN own_values ON target = concat(
    supplier, '/', if(supplier IN (1, 5), client_id, entity_id), '/',
    if(supplier IN (5, 6), procedure_id, NULL), '/', setting_name
)
GROUP BY entity_type, entity_id, procedure_id, setting_name
