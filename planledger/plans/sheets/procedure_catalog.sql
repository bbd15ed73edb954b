-- uses: code_procedures
SELECT procedure_id, t.*
FROM treatment_codes t JOIN code_procedures USING (treatment_code)
WHERE procedure_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY procedure_id ORDER BY treatment_code) = 1
