-- uses: setting_rows, live_tiers
SELECT * FROM (
    SELECT 'setting' AS kind, entity_type, entity_id, procedure_id, setting_name,
        count(*) AS copies, max(value_id) AS winner_id,
        count(DISTINCT [lower(rtrim(setting_value, ' '))]) > 1 AS conflicting
    FROM setting_rows GROUP BY ALL
    UNION ALL
    SELECT 'tier', 2, entity_id, NULL, setting_name, copies, tier_id, false FROM live_tiers
    UNION ALL
    SELECT 'amount', 6, entity_id, procedure_id, setting_name, count(*), max(amount_id),
        count(DISTINCT amount) > 1
    FROM incentive_amounts JOIN live_tiers USING (tier_id)
    WHERE is_active AND amount IS NOT NULL AND procedure_id IS NOT NULL
    GROUP BY entity_id, procedure_id, setting_name
)
WHERE copies > 1
