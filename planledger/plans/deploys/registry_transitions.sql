-- uses: drift_guard
WITH decided AS (
    SELECT b.*, CASE
        WHEN is_deployed AND rollback_requested THEN if(may_roll_back, 'rolled_back', 'refused')
        WHEN NOT is_deployed AND date_last_rolled_back IS NULL THEN 'deployed'
        ELSE 'none' END AS action
    FROM builds b LEFT JOIN drift_guard USING (build_id)
)
SELECT build_id, action,
    CASE action WHEN 'deployed' THEN true WHEN 'rolled_back' THEN false
        ELSE is_deployed END AS is_deployed,
    if(action = 'deployed', TIMESTAMP '2025-01-01', date_last_deployed) AS date_last_deployed,
    if(action = 'rolled_back', TIMESTAMP '2025-01-01', date_last_rolled_back)
        AS date_last_rolled_back
FROM decided
