-- uses: complete_sheets
SELECT new_id AS build_id, sheet_id,
    if(trim(build_name, ' ') <> '', build_name, 'Build ' || new_id) AS build_name,
    false AS is_deployed, ticket, 'Incentives Template' AS import_type, 'UNKN' AS environment,
    TIMESTAMP '2025-01-01' AS date_added, submitted_by AS added_by, notes
FROM (
    SELECT *,
        (SELECT coalesce(max(build_id), 0) FROM builds) + row_number() OVER (ORDER BY sheet_id)
            AS new_id
    FROM complete_sheets
)
