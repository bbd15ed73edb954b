SELECT plan_id, client_id
FROM benefit_plans p JOIN client_accounts c USING (client_id)
WHERE p.is_active AND c.is_active
