-- uses: import_resolve_rows, incentive_type_qa
SELECT r.sheet_id, list_position(['cto', 'static', 'dynamic'], type_key) AS requested_type,
    coalesce(q.incentive_type, -1) AS live_type, count(*) AS row_count
FROM import_resolve_rows r
JOIN folded_rows USING (row_id)
LEFT JOIN incentive_type_qa q ON q.entity_type = r.entity_type AND q.entity_id = r.entity_id
    AND q.procedure_id IS NOT DISTINCT FROM r.procedure_id
WHERE reject_reason IS NULL AND type_key IN ('cto', 'static', 'dynamic')
GROUP BY ALL
