-- uses: procedure_catalog
WITH known AS (
    SELECT 'client' AS kind, client_id AS id FROM client_accounts
    UNION ALL SELECT 'plan', plan_id FROM benefit_plans
    UNION ALL SELECT 'tier', tier_id FROM incentive_tiers
    UNION ALL SELECT 'setting', setting_id FROM setting_definitions
    UNION ALL SELECT 'build', build_id FROM builds
    UNION ALL SELECT 'sheet', sheet_id FROM import_sheets
    UNION ALL SELECT 'procedure', procedure_id FROM procedure_catalog
), links (table_name, record_id, column_name, kind, id) AS (
    SELECT 'benefit_plans', plan_id, 'client_id', 'client', client_id FROM benefit_plans
    UNION ALL SELECT 'incentive_tiers', tier_id, 'plan_id', 'plan', plan_id FROM incentive_tiers
    UNION ALL SELECT 'incentive_amounts', amount_id, 'tier_id', 'tier', tier_id
    FROM incentive_amounts
    UNION ALL SELECT 'incentive_amounts', amount_id, 'procedure_id', 'procedure', procedure_id
    FROM incentive_amounts
    UNION ALL SELECT 'setting_values', value_id, 'setting_id', 'setting', setting_id
    FROM setting_values
    UNION ALL SELECT 'setting_values', value_id, 'entity_id',
        if(entity_type IN (1, 5), 'client', 'plan'), entity_id
    FROM setting_values WHERE entity_type IN (1, 2, 5, 6)
    UNION ALL SELECT 'setting_values', value_id, 'treatment_code', 'procedure', procedure_id
    FROM setting_values LEFT JOIN code_procedures USING (treatment_code) WHERE entity_type IN (5, 6)
    UNION ALL SELECT 'build_details', detail_id, 'build_id', 'build', build_id FROM build_details
    UNION ALL SELECT 'build_details', detail_id, 'setting_id', 'setting', setting_id
    FROM build_details
    UNION ALL SELECT 'build_details', detail_id, 'entity_id',
        if(entity_type IN (1, 5), 'client', 'plan'), entity_id
    FROM build_details WHERE entity_type IN (1, 2, 5, 6)
    UNION ALL SELECT 'build_details', detail_id, 'procedure_id', 'procedure', procedure_id
    FROM build_details WHERE entity_type IN (5, 6)
    UNION ALL SELECT 'import_rows', row_id, 'sheet_id', 'sheet', sheet_id FROM import_rows
)
SELECT table_name, record_id, column_name FROM links ANTI JOIN known USING (kind, id)
