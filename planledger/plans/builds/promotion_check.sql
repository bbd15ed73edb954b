-- uses: last_changes
WITH pairs AS (
    SELECT p.build_id AS promoted, (
        SELECT max(t.build_id) FROM builds t
        WHERE t.build_id < p.build_id AND t.environment IN ('QA', 'UAT', 'SIM')
            AND t.date_last_deployed IS NOT NULL
            AND lower(rtrim(t.ticket, ' ')) = lower(rtrim(p.ticket, ' '))
    ) AS trial
    FROM builds p WHERE environment = 'PRD'
), targets AS (
    SELECT promoted, CASE WHEN t.detail_id IS NULL THEN 'untried' WHEN p.detail_id IS NULL
        THEN 'dropped'
        WHEN p.new_key IS DISTINCT FROM t.new_key THEN 'changed' ELSE 'same' END AS status
    FROM (FROM pairs JOIN last_changes ON build_id = promoted) p
    FULL JOIN (FROM pairs JOIN last_changes ON build_id = trial) t USING (promoted, target)
)
SELECT promoted AS build_id, trial AS trial_build_id,
    count(*) FILTER (status = 'same') AS same_targets,
    count(*) FILTER (status = 'changed') AS changed_targets,
    count(*) FILTER (status = 'untried') AS untried_targets,
    count(*) FILTER (status = 'dropped') AS dropped_targets,
    CASE WHEN trial IS NULL THEN 'untried' WHEN count(status) = same_targets THEN 'identical'
        ELSE 'differs' END AS verdict
FROM pairs LEFT JOIN targets USING (promoted)
GROUP BY promoted, trial
