-- uses: validate_import
WITH columns_by_status AS (
    SELECT sheet_id,
        count(*) FILTER (status = 'match') AS matched_columns,
        count(*) FILTER (status = 'missing') AS missing_columns,
        count(*) FILTER (status = 'extra') AS extra_columns
    FROM sheet_columns GROUP BY sheet_id
), row_counts AS (
    SELECT sheet_id, count(*) AS total, count(modify_type) AS kept
    FROM import_rows GROUP BY sheet_id
), failures AS (
    SELECT sheet_id, count(*) AS errors, count(DISTINCT row_number) AS failed_rows,
        first(error_type ORDER BY frequency DESC, error_type) AS top_error
    FROM (
        SELECT *, count(*) OVER (PARTITION BY sheet_id, error_type) AS frequency
        FROM validate_import WHERE row_number > 0
    )
    GROUP BY sheet_id
)
SELECT c.*, coalesce(total, 0) AS total_rows, coalesce(total - kept, 0) AS empty_rows,
    coalesce(kept, 0) AS kept_rows, coalesce(f.errors, 0) AS errors,
    coalesce(f.failed_rows, 0) AS failed_rows, top_error,
    CASE WHEN missing_columns > 0 THEN 'stopped' WHEN f.errors > 0 THEN 'failed'
        ELSE 'ready' END AS verdict
FROM columns_by_status c LEFT JOIN row_counts USING (sheet_id) LEFT JOIN failures f USING (sheet_id)
