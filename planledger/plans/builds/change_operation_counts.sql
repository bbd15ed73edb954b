-- uses: build_changes
SELECT build_id,
    CASE WHEN is_deployed THEN 'deployed' WHEN date_last_rolled_back IS NOT NULL THEN 'rolled_back'
        ELSE 'pending' END AS state,
    count(*) FILTER (operation = 'insert') AS inserts,
    count(*) FILTER (operation = 'update') AS updates,
    count(*) FILTER (operation = 'delete') AS deletes,
    count(problem) AS unusable,
    count(operation) FILTER (regexp_full_match(setting_name, 'static_tier_[123]')) AS tier_changes,
    count(DISTINCT (entity_type, entity_id)) FILTER (operation IS NOT NULL) AS entities
FROM builds LEFT JOIN build_changes USING (build_id)
GROUP BY ALL
