-- uses: changes
WITH RECURSIVE touches AS (
    SELECT build_id, target, rollback_requested,
        dense_rank() OVER (ORDER BY date_last_deployed NULLS FIRST, build_id) AS place
    FROM changes WHERE is_deployed
), covers AS (
    SELECT DISTINCT a.build_id AS covered, b.build_id AS covering, a.rollback_requested
    FROM touches a JOIN touches b USING (target) WHERE a.place < b.place
), reached AS (
    SELECT covered AS build_id, covering AS prerequisite_build_id, true AS direct
    FROM covers WHERE rollback_requested
    UNION
    SELECT build_id, covering, false FROM reached JOIN covers ON covered = prerequisite_build_id
)
SELECT build_id, prerequisite_build_id, bool_or(direct) AS shares_target FROM reached GROUP BY ALL
