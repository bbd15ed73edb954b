-- uses: import_resolve_rows
WITH resolved AS (
    SELECT * FROM import_resolve_rows JOIN folded_rows USING (row_id, sheet_id)
    WHERE reject_reason IS NULL
)
SELECT row_id, sheet_id, entity_type, entity_id, procedure_id,
    unnest([
        'provider_type', 'show_incentives',
        'percentage_of_savings', 'maximum_incentive_amount', 'minimum_incentive_amount'
    ]) AS setting_name,
    unnest([
        if(type_key = 'dynamic', 'dynamic', 'standard'), if(type_key = 'cto', 'false', 'true'),
        coalesce(di_savings, '0'), coalesce(di_max_incentive, '0'), coalesce(di_min_incentive, '0')
    ]) AS new_value
FROM resolved
UNION ALL
SELECT row_id, sheet_id, entity_type, entity_id, procedure_id,
    unnest(['static_tier_1', 'static_tier_2', 'static_tier_3']),
    try_cast(unnest([static_tier_1, static_tier_2, static_tier_3]) AS DECIMAL(18, 2))::VARCHAR
FROM resolved
WHERE entity_type = 6
