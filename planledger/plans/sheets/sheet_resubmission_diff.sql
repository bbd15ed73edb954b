WITH pairs AS (
    SELECT sheet_id, lag(sheet_id) OVER (
        PARTITION BY lower(rtrim(ticket, ' ')) ORDER BY submitted_at, sheet_id
    ) AS previous_sheet_id
    FROM import_sheets WHERE ticket IS NOT NULL
    QUALIFY previous_sheet_id IS NOT NULL
), lines AS (
    SELECT sheet_id AS of_sheet, row_id,
        [lower(rtrim(cell, ' ')) FOR cell IN [hierarchy, client_name, plan_name, treatment_code]]
            AS line,
        [lower(rtrim(cell, ' ')) FOR cell IN [
            incentive_type, di_savings, di_max_incentive, di_min_incentive,
            static_tier_1, static_tier_2, static_tier_3
        ]] AS content
    FROM import_rows WHERE modify_type IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sheet_id, line ORDER BY row_id DESC) = 1
)
SELECT sheet_id, previous_sheet_id, later.row_id, earlier.row_id AS previous_row_id,
    CASE WHEN earlier.row_id IS NULL THEN 'added' WHEN later.row_id IS NULL THEN 'removed'
        ELSE 'changed' END AS difference
FROM (FROM pairs JOIN lines ON of_sheet = sheet_id) later
FULL JOIN (FROM pairs JOIN lines ON of_sheet = previous_sheet_id) earlier
    USING (sheet_id, previous_sheet_id, line)
WHERE later.content IS DISTINCT FROM earlier.content
