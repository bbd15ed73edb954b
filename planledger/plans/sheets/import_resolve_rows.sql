-- uses: folded_rows, code_procedures
WITH client_matches AS (
    SELECT row_id, level, plan_key, client_id
    FROM folded_rows r JOIN client_accounts c ON lower(rtrim(c.client_name, ' ')) = r.client_key
), entity_matches AS (
    SELECT row_id, client_id AS entity_id FROM client_matches WHERE level IN (1, 5)
    UNION ALL
    SELECT row_id, plan_id
    FROM client_matches JOIN benefit_plans USING (client_id)
    WHERE level IN (2, 6) AND lower(rtrim(plan_name, ' ')) = plan_key
), judged AS (
    SELECT row_id, sheet_id, level, procedure_id,
        CASE
            WHEN modify_type IS NULL THEN 'empty'
            WHEN level IS NULL THEN 'hierarchy'
            WHEN row_id NOT IN (SELECT row_id FROM client_matches) THEN 'client'
            WHEN row_id NOT IN (SELECT row_id FROM entity_matches) THEN 'plan'
            WHEN level IN (5, 6) AND procedure_id IS NULL THEN 'code'
            WHEN level = 6 AND false IN [
                regexp_full_match(cell, ' *[+-]?([0-9]{1,15}([.][0-9]*)?|[.][0-9]+) *')
                FOR cell IN [static_tier_1, static_tier_2, static_tier_3]
            ] THEN 'amount'
        END AS reject_reason
    FROM folded_rows LEFT JOIN code_procedures USING (treatment_code)
)
SELECT row_id, sheet_id, level AS entity_type, entity_id,
    CASE WHEN level IN (5, 6) THEN procedure_id END AS procedure_id, reject_reason
FROM judged JOIN entity_matches USING (row_id)
WHERE reject_reason IS NULL
UNION ALL
SELECT row_id, sheet_id, NULL, NULL, NULL, reject_reason FROM judged WHERE reject_reason IS NOT NULL
