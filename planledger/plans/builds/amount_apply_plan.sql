-- uses: changes, live_amounts
SELECT detail_id, build_id, entity_id AS plan_id, procedure_id,
    try_cast(setting_name[-1] AS INTEGER) AS tier_number, t.tier_id, amount_id, operation,
    try_cast(new_value AS DECIMAL(18, 2)) AS new_amount,
    try_cast(old_value AS DECIMAL(18, 2)) AS old_amount, amount AS live_amount,
    coalesce(modified_reason || '; ' || ticket, modified_reason, ticket) AS reason
FROM changes
LEFT JOIN live_tiers t USING (entity_id, setting_name)
LEFT JOIN live_amounts USING (entity_id, setting_name, procedure_id)
WHERE is_tier
