-- uses: import_reference_flags, import_amount_flags
WITH judged AS (
    SELECT sent_at, modify_type, len([
        flag FOR flag IN [
            client_ok, plan_ok, treatment_ok, hierarchy_ok, modify_ok, type_ok, ticket_ok,
            savings_ok, max_ok, min_ok, tier1_ok, tier2_ok, tier3_ok, parameters_ok
        ] IF NOT flag
    ]) AS failures
    FROM import_rows
    LEFT JOIN import_reference_flags USING (row_id)
    LEFT JOIN import_amount_flags USING (row_id)
)
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) AS total_rows,
    count(*) FILTER (modify_type IS NULL) AS empty_rows,
    count(*) FILTER (failures > 0) AS failed_rows,
    count(modify_type) FILTER (failures = 0) AS passed_rows, sum(failures)::BIGINT AS errors
FROM judged
GROUP BY ALL
