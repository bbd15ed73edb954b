-- uses: upsert_setting_values, merge_incentive_amounts
WITH setting_values AS (
    SELECT coalesce(prior_id, 0) AS value_id, * EXCLUDE (prior_id, action)
    FROM upsert_setting_values
), incentive_amounts AS (
    SELECT coalesce(prior_id, 0) AS amount_id, * EXCLUDE (prior_id) FROM merge_incentive_amounts
)
FROM (${audited_entities})
