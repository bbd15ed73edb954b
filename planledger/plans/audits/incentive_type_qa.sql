-- uses: audited_entities
SELECT entity_type, entity_id, procedure_id, show_incentives, provider_type,
    minimum_incentive_amount, maximum_incentive_amount, percentage_of_savings,
    static_tier_1, static_tier_2, static_tier_3, incentive_type
FROM audited_entities
