-- uses: build_requests, own_values
SELECT build_id, sheet_id, entity_type, entity_id, procedure_id, setting_name, new_value,
    live_value AS old_value, arg_min(typed_name, row_id) AS entity_name,
    CASE WHEN new_value IS NULL THEN 'delete' WHEN live_value IS NULL THEN 'insert'
        ELSE 'update' END AS operation
FROM (SELECT * REPLACE (nullif(new_value, 'NO_VALUE') AS new_value) FROM build_requests)
LEFT JOIN (SELECT target, nullif(live_value, 'NO_VALUE') AS live_value FROM own_values)
    USING (target)
WHERE modify_key IN ('update', 'insert', 'delete')
    AND lower(rtrim(new_value, ' ')) IS DISTINCT FROM lower(rtrim(live_value, ' '))
GROUP BY ALL
