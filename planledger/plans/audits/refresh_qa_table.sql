-- uses: incentive_type_qa, audit_after_deploy
WITH refreshed AS (
    SELECT entity_type, entity_id, procedure_id, show_incentives, provider_type,
        minimum_incentive_amount, maximum_incentive_amount, percentage_of_savings,
        static_tier_1, static_tier_2, static_tier_3, incentive_type
    FROM audit_after_deploy
)
SELECT *, true AS changed FROM (FROM refreshed EXCEPT FROM incentive_type_qa)
UNION ALL
SELECT *, false FROM (FROM refreshed INTERSECT FROM incentive_type_qa)
