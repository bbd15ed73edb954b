-- uses: changes
SELECT detail_id, build_id, entity_type, entity_id, procedure_id, setting_name,
    c.old_value AS new_value, c.new_value AS old_value,
    CASE c.operation WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert'
        ELSE 'update' END AS operation,
    row_number() OVER (PARTITION BY build_id ORDER BY detail_id DESC) AS undo_step
FROM changes c
WHERE is_deployed
