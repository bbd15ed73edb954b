-- uses: effective_settings, tier_matrix
-- The audit report with each entity's client, two sources, and whether it is priced.
WITH numbers AS (
    SELECT *, CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]{1,15}([.][0-9]*)?|[.][0-9]+) *')
        THEN try_cast(trunc(try_cast(value AS DECIMAL(18, 2))) AS SMALLINT) END AS number
    FROM effective_settings
), wide AS (
    SELECT entity_type, entity_id, procedure_id,
        left(any_value(value) FILTER (setting_name = 'show_incentives'), 6) AS show_incentives,
        left(any_value(value) FILTER (setting_name = 'provider_type'), 12) AS provider_type,
        any_value(number) FILTER (setting_name = 'minimum_incentive_amount')
            AS minimum_incentive_amount,
        any_value(number) FILTER (setting_name = 'maximum_incentive_amount')
            AS maximum_incentive_amount,
        any_value(number) FILTER (setting_name = 'percentage_of_savings') AS percentage_of_savings,
        any_value(source) FILTER (setting_name = 'provider_type') AS provider_source,
        any_value(source) FILTER (setting_name = 'show_incentives') AS show_source
    FROM numbers GROUP BY ALL
)
SELECT w.*, u.client_id, static_tier_1, static_tier_2, static_tier_3,
    m.plan_id IS NOT NULL AS priced,
    lower(rtrim(provider_type, ' ')) AS provider_key,
    lower(rtrim(show_incentives, ' ')) AS show_key,
    CASE
        WHEN provider_key = 'standard' AND show_key = 'false' AND NOT priced THEN 1
        WHEN provider_key = 'standard' AND show_key = 'true' AND (priced OR w.entity_type <> 6)
            THEN 2
        WHEN provider_key = 'dynamic' AND show_key = 'true' AND NOT priced
            AND minimum_incentive_amount <> 0 AND maximum_incentive_amount <> 0
            AND percentage_of_savings <> 0 THEN 3
        ELSE 0 END AS incentive_type
FROM wide w
JOIN entity_universe u ON u.entity_type = w.entity_type AND u.entity_id = w.entity_id
    AND u.procedure_id IS NOT DISTINCT FROM w.procedure_id
LEFT JOIN tier_matrix m ON m.plan_id = if(w.entity_type = 6, w.entity_id, NULL)
    AND m.procedure_id = w.procedure_id
