-- uses: audited_entities
WITH profiles AS (
    SELECT entity_id AS plan_id, client_id, list(
        row(
            procedure_id, show_key, provider_key,
            minimum_incentive_amount, maximum_incentive_amount, percentage_of_savings,
            static_tier_1, static_tier_2, static_tier_3
        ) ORDER BY procedure_id
    ) AS profile
    FROM audited_entities WHERE entity_type IN (2, 6) GROUP BY ALL
)
SELECT plan_id, client_id, min(plan_id) OVER equal AS group_id, count(*) OVER equal AS group_size
FROM profiles
WINDOW equal AS (PARTITION BY client_id, profile)
