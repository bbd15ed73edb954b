-- uses: sheet_columns
WITH filled AS (
    SELECT sheet_id, replace(cell, '_', ' ') AS column_key, count(*) AS cells
    FROM (SELECT * EXCLUDE (row_id, sent_at) FROM import_rows)
    UNPIVOT (content FOR cell IN (COLUMNS(* EXCLUDE (sheet_id))))
    GROUP BY ALL
)
SELECT c.*, CASE WHEN status = 'match' THEN coalesce(cells, 0) END AS filled_cells
FROM sheet_columns c LEFT JOIN filled USING (sheet_id, column_key)
