SELECT plan_id AS entity_id, 'static_tier_' || tier_number AS setting_name,
    max(tier_id) AS tier_id, count(*) AS copies
FROM incentive_tiers
WHERE is_active AND plan_id IS NOT NULL AND tier_number BETWEEN 1 AND 3
GROUP BY ALL
