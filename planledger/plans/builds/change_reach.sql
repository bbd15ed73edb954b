-- uses: changes, entity_universe, own_values
WITH below AS (
    SELECT entity_id AS plan_id, procedure_id AS procedure, client_id, unnest([
        concat('1/', client_id, '/'), concat('2/', entity_id, '/'),
        concat('5/', client_id, '/', procedure_id)
    ]) AS ancestor
    FROM entity_universe WHERE entity_type = 6
)
SELECT detail_id, build_id, entity_type, entity_id, procedure_id, setting_name,
    count(plan_id) AS entities_below,
    count(plan_id) FILTER (
        concat('6/', plan_id, '/', procedure, '/', setting_name) IN (SELECT target FROM own_values)
        OR entity_type IN (1, 2)
            AND concat('5/', client_id, '/', procedure, '/', setting_name)
                IN (SELECT target FROM own_values)
        OR entity_type = 1
            AND concat('2/', plan_id, '//', setting_name) IN (SELECT target FROM own_values)
    ) AS shielded,
    entities_below - shielded AS reached
FROM changes LEFT JOIN below ON ancestor = concat(entity_type, '/', entity_id, '/', procedure_id)
WHERE is_pending AND entity_type <> 6
GROUP BY detail_id, build_id, entity_type, entity_id, procedure_id, setting_name
