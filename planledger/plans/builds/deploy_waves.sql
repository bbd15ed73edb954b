-- uses: changes
WITH RECURSIVE waits AS (
    SELECT DISTINCT a.build_id AS earlier, b.build_id AS later
    FROM changes a JOIN changes b USING (target)
    WHERE a.is_pending AND b.is_pending AND a.build_id < b.build_id
), paths AS (
    SELECT build_id, 1 AS length FROM builds WHERE NOT is_deployed AND date_last_rolled_back IS NULL
    UNION
    SELECT later, length + 1 FROM paths JOIN waits ON earlier = build_id
)
SELECT build_id, max(length) AS wave, count(*) OVER (PARTITION BY max(length)) AS wave_size
FROM paths
GROUP BY build_id
