-- uses: last_changes
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY target ORDER BY build_id) AS place
    FROM last_changes WHERE is_pending
)
SELECT a.build_id AS earlier_build_id, b.build_id AS later_build_id, count(*) AS shared_targets,
    count(*) FILTER (a.new_key IS DISTINCT FROM b.new_key) AS overwritten,
    count(*) FILTER (a.new_key IS DISTINCT FROM b.old_key) AS unaware,
    coalesce(lower(rtrim(a.ticket, ' ')) = lower(rtrim(b.ticket, ' ')), false) AS same_ticket
FROM placed a JOIN placed b ON a.target = b.target AND a.place + 1 = b.place
GROUP BY ALL
