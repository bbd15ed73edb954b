-- uses: live_values
SELECT *, CASE
    WHEN setting_name = 'show_incentives'
        THEN if(lower(rtrim(value, ' ')) IN ('true', 'false'), NULL, 'unknown_keyword')
    WHEN setting_name = 'provider_type'
        THEN if(lower(rtrim(value, ' ')) IN ('standard', 'dynamic'), NULL, 'unknown_keyword')
    WHEN regexp_full_match(setting_name, 'static_tier_[123]')
        THEN if(try_cast(value AS DOUBLE) < 0, 'negative', NULL)
    WHEN setting_name NOT IN (
        'minimum_incentive_amount', 'maximum_incentive_amount', 'percentage_of_savings'
    ) THEN NULL
    WHEN NOT regexp_full_match(value, ' *[+-]?[0-9]{1,15} *') OR try_cast(value AS INTEGER) IS NULL
        THEN 'not_whole'
    WHEN try_cast(value AS INTEGER) < 0 THEN 'negative'
    WHEN try_cast(value AS INTEGER) > 100 AND setting_name = 'percentage_of_savings'
        THEN 'above_100'
END AS finding
FROM live_values
WHERE finding IS NOT NULL
