-- uses: folded_rows
SELECT row_id, sheet_id,
    EXISTS (
        FROM client_accounts c WHERE c.is_active AND lower(rtrim(c.client_name, ' ')) = r.client_key
    ) AS client_ok,
    CASE
        WHEN level IN (2, 6) THEN EXISTS (
            FROM benefit_plans p JOIN client_accounts c USING (client_id)
            WHERE p.is_active AND lower(rtrim(p.plan_name, ' ')) = r.plan_key
                AND lower(rtrim(c.client_name, ' ')) = r.client_key
        )
        WHEN level IN (1, 5) THEN plan_name IS NULL
        ELSE false END AS plan_ok,
    CASE
        WHEN level IN (5, 6) THEN EXISTS (
            FROM treatment_codes t WHERE lower(rtrim(t.treatment_code, ' ')) = r.code_key
        )
        WHEN level IN (1, 2) THEN treatment_code IS NULL
        ELSE false END AS treatment_ok,
    level IS NOT NULL AS hierarchy_ok,
    modify_key IN ('update', 'insert', 'delete') AS modify_ok,
    coalesce(type_key IN ('dynamic', 'static', 'cto'), false) AS type_ok,
    ticket IS NOT NULL AS ticket_ok
FROM folded_rows r
WHERE modify_type IS NOT NULL
