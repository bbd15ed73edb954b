-- Sheet rows with their names and keywords as they are compared.
SELECT *,
    CASE lower(rtrim(hierarchy, ' '))
        WHEN 'client' THEN 1 WHEN 'plan' THEN 2
        WHEN 'client treatment' THEN 5 WHEN 'plan treatment' THEN 6 END AS level,
    lower(rtrim(client_name, ' ')) AS client_key,
    lower(rtrim(plan_name, ' ')) AS plan_key,
    lower(rtrim(treatment_code, ' ')) AS code_key,
    lower(rtrim(incentive_type, ' ')) AS type_key,
    lower(rtrim(modify_type, ' ')) AS modify_key
FROM import_rows
