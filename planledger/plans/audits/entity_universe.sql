-- uses: active_plans, code_procedures
WITH listed AS (
    SELECT * FROM covered_treatments JOIN code_procedures USING (treatment_code)
    WHERE procedure_id IS NOT NULL
), by_client AS (
    SELECT * FROM active_plans JOIN listed ON entity_id = client_id
    WHERE entity_type = 5 AND is_active
)
SELECT 1 AS entity_type, client_id AS entity_id, NULL::BIGINT AS procedure_id, client_id
FROM active_plans
UNION SELECT 2, plan_id, NULL, client_id FROM active_plans
UNION SELECT 5, client_id, procedure_id, client_id FROM by_client
UNION SELECT 6, plan_id, procedure_id, client_id FROM by_client
UNION SELECT 6, plan_id, procedure_id, client_id
FROM active_plans JOIN listed ON entity_id = plan_id WHERE entity_type = 6
