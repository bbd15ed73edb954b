-- uses: changes
WITH RECURSIVE pending AS (
    FROM builds WHERE NOT is_deployed AND date_last_rolled_back IS NULL
), ties AS (
    SELECT build_id, 'ticket ' || lower(rtrim(ticket, ' ')) AS tie FROM pending
    UNION
    SELECT build_id, if(entity_type IN (1, 5), 'client ', 'plan ') || entity_id
    FROM changes WHERE is_pending
), links AS (
    SELECT DISTINCT a.build_id AS one, b.build_id AS other FROM ties a JOIN ties b USING (tie)
), reached AS (
    SELECT build_id, build_id AS start FROM pending
    UNION
    SELECT other, start FROM reached JOIN links ON one = build_id WHERE start < other
)
SELECT build_id, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached
GROUP BY build_id
