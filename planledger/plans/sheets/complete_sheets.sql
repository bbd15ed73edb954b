-- uses: sheet_columns
SELECT * FROM import_sheets
WHERE sheet_id NOT IN (SELECT sheet_id FROM sheet_columns WHERE status = 'missing')
