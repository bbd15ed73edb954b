-- uses: build_changes
SELECT 'entity_types' AS table_name, 9 AS row_count, 1 AS min_id, 9 AS max_id
UNION ALL SELECT 'change_operations', 3, 1, 3
UNION ALL SELECT 'settings', count(*), min(setting_id), max(setting_id) FROM setting_definitions
UNION ALL SELECT 'registry', count(*), min(build_id), max(build_id) FROM builds
UNION ALL SELECT 'changes', count(*), min(detail_id), max(detail_id)
FROM build_changes WHERE problem IS NULL
UNION ALL SELECT 'quarantine', count(*), min(detail_id), max(detail_id)
FROM build_changes WHERE problem IS NOT NULL
