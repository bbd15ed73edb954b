-- uses: effective_settings
SELECT plan_id, client_id,
    any_value(value) FILTER (setting_name = 'show_incentives') AS show_incentives,
    any_value(value) FILTER (setting_name = 'provider_type') AS provider_type,
    any_value(value) FILTER (setting_name = 'minimum_incentive_amount') AS minimum_incentive_amount,
    any_value(value) FILTER (setting_name = 'maximum_incentive_amount') AS maximum_incentive_amount,
    any_value(value) FILTER (setting_name = 'percentage_of_savings') AS percentage_of_savings
FROM active_plans JOIN effective_settings ON entity_type = 2 AND entity_id = plan_id
GROUP BY ALL
