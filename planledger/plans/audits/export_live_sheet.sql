-- uses: audited_entities, procedure_catalog
SELECT entity_type, entity_id, procedure_id,
    CASE entity_type WHEN 1 THEN 'Client' WHEN 2 THEN 'Plan'
        WHEN 5 THEN 'Client Treatment' ELSE 'Plan Treatment' END AS hierarchy,
    client_name, plan_name, treatment_code,
    if(q.incentive_type = 3, percentage_of_savings::VARCHAR, NULL) AS di_savings,
    if(q.incentive_type = 3, maximum_incentive_amount::VARCHAR, NULL) AS di_max_incentive,
    if(q.incentive_type = 3, minimum_incentive_amount::VARCHAR, NULL) AS di_min_incentive,
    if(q.incentive_type = 2, q.static_tier_1::VARCHAR, NULL) AS static_tier_1,
    if(q.incentive_type = 2, q.static_tier_2::VARCHAR, NULL) AS static_tier_2,
    if(q.incentive_type = 2, q.static_tier_3::VARCHAR, NULL) AS static_tier_3,
    ['CTO', 'Static', 'Dynamic'][q.incentive_type] AS incentive_type,
    'update' AS modify_type
FROM audited_entities q
JOIN client_accounts USING (client_id)
LEFT JOIN procedure_catalog USING (procedure_id)
LEFT JOIN benefit_plans ON plan_id = if(entity_type IN (2, 6), entity_id, NULL)
WHERE q.incentive_type > 0
