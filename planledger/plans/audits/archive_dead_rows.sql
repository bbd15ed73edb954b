-- uses: setting_rows
WITH settings AS (
    SELECT value_id AS record_id,
        max(value_id) OVER (PARTITION BY entity_type, entity_id, procedure_id, setting_name)
            AS newest,
        CASE WHEN newest > value_id THEN 'superseded' WHEN setting_value IS NULL THEN 'empty' END
            AS reason
    FROM setting_rows
), tiers AS (
    SELECT tier_id AS record_id,
        max(tier_id) FILTER (is_active AND plan_id IS NOT NULL AND tier_number IS NOT NULL)
            OVER (PARTITION BY plan_id, tier_number) AS newest,
        CASE WHEN is_active IS NOT TRUE THEN 'inactive' WHEN newest > tier_id THEN 'superseded' END
            AS reason
    FROM incentive_tiers
), amounts AS (
    SELECT amount_id AS record_id,
        max(amount_id) FILTER (is_active AND amount IS NOT NULL)
            OVER (PARTITION BY tier_id, procedure_id) AS latest,
        CASE WHEN is_active IS NOT TRUE THEN 'inactive'
            WHEN t.record_id IS NULL OR t.reason IS NOT NULL THEN 'dead_tier'
            WHEN amount IS NULL OR procedure_id IS NULL THEN 'empty'
            WHEN latest > amount_id THEN 'superseded' END
    FROM incentive_amounts LEFT JOIN tiers t ON t.record_id = tier_id
)
SELECT table_name, record_id, reason, if(reason = 'superseded', newest, NULL) AS superseded_by
FROM (
    SELECT 'setting_values' AS table_name, * FROM settings
    UNION ALL SELECT 'incentive_tiers', * FROM tiers
    UNION ALL SELECT 'incentive_amounts', * FROM amounts
)
WHERE reason IS NOT NULL
