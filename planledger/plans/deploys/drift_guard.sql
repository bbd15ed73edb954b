-- uses: changes, own_values
SELECT build_id, count(detail_id) AS changes,
    count(*) FILTER (NOT is_tier AND new_key <> live_key) AS config_drift,
    count(*) FILTER (is_tier AND new_key <> live_key) AS amount_drift,
    count(*) FILTER ((new_key IS NULL) <> (live_key IS NULL)) AS one_sided,
    config_drift = 0 AND amount_drift = 0 AS may_roll_back,
    may_roll_back AND one_sided = 0 AS may_roll_back_strict
FROM builds b LEFT JOIN changes USING (build_id) LEFT JOIN own_values USING (target)
WHERE b.is_deployed
GROUP BY build_id
