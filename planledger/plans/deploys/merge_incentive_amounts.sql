-- uses: changes, live_tiers
WITH steps AS (
    SELECT tier_id, procedure_id, operation, ticket,
        try_cast(new_value AS DECIMAL(18, 2)) AS new_amount,
        row_number() OVER (ORDER BY build_id, detail_id) AS place
    FROM changes JOIN live_tiers USING (entity_id, setting_name) WHERE is_pending
), all_rows AS (
    SELECT amount_id AS prior_id, * EXCLUDE (amount_id), 0 AS added_at FROM incentive_amounts
    UNION ALL
    SELECT NULL, tier_id, procedure_id, new_amount, 0, true, TIMESTAMP '2025-01-01', 'deployer',
        NULL, NULL, ticket, place
    FROM steps WHERE operation = 'insert'
), fates AS (
    SELECT r.*, count(place) > 0 AS updated, arg_max(new_amount, place) AS last_amount,
        string_agg(ticket, '; ' ORDER BY place) AS tickets,
        count(*) FILTER (operation = 'delete') AS deletes
    FROM all_rows r
    LEFT JOIN steps s ON s.tier_id = if(r.is_active AND r.amount IS NOT NULL, r.tier_id, NULL)
        AND s.procedure_id = r.procedure_id AND place > added_at AND operation <> 'insert'
    GROUP BY ALL
)
SELECT prior_id, tier_id, procedure_id, if(updated, last_amount, amount) AS amount, nominal_amount,
    is_active, date_added, added_by,
    if(updated, TIMESTAMP '2025-01-01', date_modified) AS date_modified,
    if(updated, 'deployer', modified_by) AS modified_by,
    coalesce(modified_reason || '; ' || tickets, modified_reason, tickets) AS modified_reason
FROM fates
WHERE deletes = 0
