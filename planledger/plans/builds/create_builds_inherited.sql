-- uses: build_requests, current_values
SELECT DISTINCT build_id, sheet_id, entity_type, entity_id,
    coalesce(procedure_id, -1) AS procedure_id,
    setting_name, coalesce(r.new_value, 'NO_VALUE') AS new_value, current_value AS old_value,
    source AS old_source
FROM build_requests r JOIN current_values USING (target)
WHERE lower(rtrim(current_value, ' ')) <> lower(rtrim(coalesce(r.new_value, 'NO_VALUE'), ' '))
