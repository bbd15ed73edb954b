-- uses: procedure_catalog
SELECT s.treatment_code, procedure_id, c.treatment_code AS catalog_code, category_code, uses
FROM code_procedures s LEFT JOIN procedure_catalog c USING (procedure_id)
