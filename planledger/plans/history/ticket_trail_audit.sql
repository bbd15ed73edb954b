WITH trails AS (
    SELECT amount_id,
        [lower(trim(entry, ' ')) FOR entry IN split(modified_reason, ';')
            IF trim(entry, ' ') <> ''] AS trail
    FROM incentive_amounts
), mentioned AS (
    SELECT amount_id, unnest(trail) AS entry, trail[-1] AS last_entry FROM trails
)
SELECT entry AS ticket, count(*) AS mentions, count(DISTINCT amount_id) AS amount_rows,
    count(DISTINCT amount_id) FILTER (entry = last_entry) AS latest_on,
    (SELECT count(*) FROM builds b WHERE is_deployed AND lower(trim(b.ticket, ' ')) = entry)
        AS deployed_builds
FROM mentioned
GROUP BY entry
