-- uses: upsert_setting_values, merge_incentive_amounts
SELECT unnest(['before', 'stopped']) AS phase,
    (SELECT count(*) FROM setting_values) AS setting_rows,
    count(*) AS amount_rows, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS amount_total,
    coalesce(sum(length(modified_reason)), 0)::BIGINT AS reason_characters,
    (SELECT count(*) FROM builds WHERE is_deployed) AS deployed_builds
FROM incentive_amounts
UNION ALL
SELECT unnest(['resumed', 'rerun']), (SELECT count(*) FROM upsert_setting_values),
    count(*), coalesce(sum(amount), 0), coalesce(sum(length(modified_reason)), 0)::BIGINT,
    (SELECT count(*) FROM builds WHERE is_deployed OR date_last_rolled_back IS NULL)
FROM merge_incentive_amounts
