-- uses: current_values
WITH judged AS (
    SELECT build_id, detail_id, old_key IS DISTINCT FROM
        if(import_type IS NOT NULL AND NOT is_tier, lower(rtrim(current_value, ' ')), live_key)
            AS stale
    FROM changes JOIN current_values USING (target) LEFT JOIN own_values USING (target)
)
SELECT build_id, count(detail_id) AS changes, count(*) FILTER (stale) AS stale_changes,
    min(detail_id) FILTER (stale) AS first_stale_detail_id, stale_changes = 0 AS up_to_date
FROM builds LEFT JOIN judged USING (build_id)
WHERE NOT is_deployed AND date_last_rolled_back IS NULL
GROUP BY build_id
