-- The procedure of every spelling of a treatment code, and how often the spelling is used.
SELECT treatment_code,
    CASE
        WHEN regexp_full_match(treatment_code, '[0-9]{5} *')
            THEN try_cast('9' || treatment_code AS BIGINT)
        WHEN regexp_full_match(treatment_code, '[0-9]{1,18} *')
            THEN try_cast(treatment_code AS BIGINT)
    END AS procedure_id,
    count(*) FILTER (is_use) AS uses
FROM (
    SELECT treatment_code, false AS is_use FROM treatment_codes
    UNION ALL SELECT treatment_code, true FROM covered_treatments
    UNION ALL SELECT treatment_code, true FROM setting_values
    UNION ALL SELECT treatment_code, true FROM import_rows
)
WHERE treatment_code IS NOT NULL
GROUP BY treatment_code
