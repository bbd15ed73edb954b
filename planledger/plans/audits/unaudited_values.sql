-- uses: live_values, entity_universe
SELECT *, CASE
    WHEN entity_type IN (1, 5) AND entity_id NOT IN (SELECT client_id FROM client_accounts)
        OR entity_type IN (2, 6) AND entity_id NOT IN (SELECT plan_id FROM benefit_plans)
        THEN 'unknown_entity'
    WHEN entity_type IN (1, 5) AND entity_id NOT IN (SELECT client_id FROM active_plans)
        OR entity_type IN (2, 6) AND entity_id NOT IN (SELECT plan_id FROM active_plans)
        THEN 'inactive'
    ELSE 'not_covered' END AS reason
FROM live_values v
WHERE NOT EXISTS (
    FROM entity_universe u WHERE u.entity_type = v.entity_type AND u.entity_id = v.entity_id
        AND u.procedure_id IS NOT DISTINCT FROM v.procedure_id
)
