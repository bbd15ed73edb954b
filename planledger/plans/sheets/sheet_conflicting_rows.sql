-- uses: requested_settings
SELECT sheet_id, entity_type, entity_id, procedure_id, max(rows) AS row_count,
    min(first_row) AS first_row_id, max(last_row) AS last_row_id,
    count(*) FILTER (variants > 1) AS conflicting_settings
FROM (
    SELECT sheet_id, entity_type, entity_id, procedure_id, setting_name,
        count(DISTINCT row_id) AS rows, min(row_id) AS first_row, max(row_id) AS last_row,
        count(DISTINCT [lower(rtrim(new_value, ' '))]) AS variants
    FROM requested_settings GROUP BY ALL
)
WHERE rows > 1
GROUP BY ALL
