-- uses: own_values, level_chains
WITH inherited AS (
    SELECT v.entity_type, entity_id, procedure_id, setting_name, value,
        coalesce(arg_min(live_value, rank), any_value(default_value)) AS inherited_value,
        coalesce(arg_min(supplier_name, rank) FILTER (live_value IS NOT NULL), 'default')
            AS inherited_from
    FROM live_values v
    JOIN setting_definitions USING (setting_name)
    LEFT JOIN benefit_plans ON plan_id = entity_id
    LEFT JOIN level_chains c ON c.entity_type = v.entity_type AND rank > 1
    LEFT JOIN own_values ON target = concat(
        supplier, '/', if(supplier IN (1, 5) AND v.entity_type IN (2, 6), client_id, entity_id),
        '/', if(supplier = 5, procedure_id, NULL), '/', setting_name
    )
    WHERE NOT regexp_full_match(setting_name, 'static_tier_[123]')
    GROUP BY v.entity_type, entity_id, procedure_id, setting_name, value
)
SELECT * FROM inherited WHERE lower(rtrim(value, ' ')) = lower(rtrim(inherited_value, ' '))
