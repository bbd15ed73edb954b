-- uses: active_plans
SELECT plan_id, procedure_id,
    max(amount) FILTER (tier_number = 1) AS static_tier_1,
    max(amount) FILTER (tier_number = 2) AS static_tier_2,
    max(amount) FILTER (tier_number = 3) AS static_tier_3
FROM active_plans JOIN incentive_tiers USING (plan_id) JOIN incentive_amounts USING (tier_id)
WHERE procedure_id IS NOT NULL
GROUP BY ALL
