-- uses: complete_sheets, import_reference_flags, import_amount_flags
WITH numbered AS (
    SELECT row_id, row_number() OVER (PARTITION BY sheet_id ORDER BY row_id) AS row_number
    FROM import_rows SEMI JOIN complete_sheets USING (sheet_id)
), verdicts AS (
    SELECT sheet_id, row_number,
        unnest([
            'Client', 'Plan', 'Treatment', 'Hierarchy', 'Modify Type', 'Incentive Type', 'Ticket',
            'DI Savings', 'DI Max Incentive', 'DI Min Incentive',
            'Static Tier 1', 'Static Tier 2', 'Static Tier 3', 'Incentive Type Parameters'
        ]) AS error_type,
        unnest([
            client_ok, plan_ok, treatment_ok, hierarchy_ok, modify_ok, type_ok, ticket_ok,
            savings_ok, max_ok, min_ok, tier1_ok, tier2_ok, tier3_ok, parameters_ok
        ]) AS ok
    FROM numbered
    JOIN import_reference_flags USING (row_id)
    JOIN import_amount_flags USING (row_id, sheet_id)
)
SELECT sheet_id, row_number, error_type FROM verdicts WHERE NOT ok
UNION ALL
SELECT sheet_id, 0, 'Missing Column: ' || required_name FROM sheet_columns WHERE status = 'missing'
