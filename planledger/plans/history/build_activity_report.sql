-- uses: changes
WITH sized AS (
    SELECT *, (SELECT count(*) FROM changes c WHERE c.build_id = b.build_id) AS size,
        floor((epoch_us(date_last_deployed) - epoch_us(date_added)) / 1000000)::BIGINT AS wait
    FROM builds b
)
SELECT date_trunc('month', date_added)::DATE AS month_start,
    coalesce(s.environment, 'UNKN') AS environment,
    count(*) AS build_count, count(*) FILTER (is_deployed) AS deployed,
    count(date_last_rolled_back) FILTER (NOT is_deployed) AS rolled_back,
    count(*) FILTER (NOT is_deployed AND date_last_rolled_back IS NULL) AS pending,
    sum(size)::BIGINT AS changes,
    list(wait ORDER BY wait NULLS LAST)[(count(wait) + 1) // 2] AS median_wait_seconds
FROM sized s
GROUP BY 1, 2
