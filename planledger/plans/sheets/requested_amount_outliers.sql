-- uses: requested_settings, live_amounts
WITH usual AS (
    SELECT procedure_id, setting_name, count(*) AS peers,
        list(amount ORDER BY amount)[(count(*) + 1) // 2] AS usual_amount
    FROM live_amounts WHERE amount > 0 GROUP BY ALL HAVING peers >= 5
)
SELECT row_id, sheet_id, entity_id AS plan_id, procedure_id, setting_name,
    try_cast(new_value AS DECIMAL(18, 2)) AS amount, usual_amount, peers
FROM requested_settings JOIN usual USING (procedure_id, setting_name)
WHERE amount >= usual_amount::DECIMAL(38, 2) * 10 OR amount::DECIMAL(38, 2) * 10 <= usual_amount
