-- uses: live_amounts
-- Every qualifying pair. The job may miss a few of those whose schedules aren't equal.
WITH entries AS (
    SELECT entity_id, procedure_id, setting_name, amount,
        count(*) OVER (PARTITION BY entity_id) AS size
    FROM live_amounts QUALIFY size >= 10
)
SELECT a.entity_id AS plan_id, b.entity_id AS other_plan_id, count(*) AS shared_entries,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM entries a JOIN entries b USING (procedure_id, setting_name, amount)
WHERE a.entity_id < b.entity_id
GROUP BY a.entity_id, b.entity_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
