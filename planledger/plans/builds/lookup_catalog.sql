-- uses: build_changes
WITH levels(id, name, display_name) AS (
    VALUES (1, 'client', 'Client'), (2, 'plan', 'Plan'), (3, 'employer', 'Employer'),
        (4, 'employer_group', 'Employer Group'), (5, 'treatment_client', 'Client Treatment'),
        (6, 'treatment_plan', 'Plan Treatment'), (7, 'treatment_employer', 'Employer Treatment'),
        (8, 'treatment_employer_group', 'Employer Group Treatment'), (9, 'default', 'Default')
), operations(id, name) AS (
    VALUES (1, 'update'), (2, 'insert'), (3, 'delete')
), entries(table_name, entry_id, entry_name, display_name, is_implemented, detail_rows) AS (
    SELECT 'entity_types', id, name, display_name, NULL,
        (SELECT count(*) FROM build_details WHERE entity_type = id)
    FROM levels
    UNION ALL
    SELECT 'change_operations', id, name, NULL, NULL,
        (SELECT count(*) FROM build_changes WHERE operation = name)
    FROM operations
    UNION ALL
    SELECT 'settings', setting_id, setting_name, NULL,
        (setting_group = 'configuration' OR setting_name SIMILAR TO 'static_tier_[123]') IS TRUE,
        (SELECT count(*) FROM build_details d WHERE d.setting_id = s.setting_id)
    FROM setting_definitions s
)
SELECT * EXCLUDE (detail_rows), TIMESTAMP '2025-01-01' AS date_added, 'deployer' AS added_by,
    NULL::TIMESTAMP AS date_modified, NULL::VARCHAR AS modified_by, 0 AS modified_version,
    NULL::VARCHAR AS modified_reason, detail_rows
FROM entries
