-- uses: create_builds_exact, create_builds_inherited
WITH exact AS (
    SELECT DISTINCT sheet_id, entity_type, entity_id, coalesce(procedure_id, -1) AS procedure_id,
        setting_name, [lower(rtrim(old_value, ' '))] AS exact_old
    FROM create_builds_exact
), inherited AS (
    SELECT DISTINCT sheet_id, entity_type, entity_id, procedure_id, setting_name,
        [if(old_source = 'no_amount', NULL, lower(rtrim(old_value, ' ')))] AS inherited_old
    FROM create_builds_inherited
), targets AS (
    FROM exact FULL JOIN inherited USING (sheet_id, entity_type, entity_id, procedure_id,
    setting_name)
)
SELECT sheet_id,
    count(*) FILTER (exact_old IS NOT NULL AND inherited_old IS NOT NULL) AS in_both,
    count(exact_old) - in_both AS only_exact,
    count(inherited_old) - in_both AS only_inherited,
    count(*) FILTER (
        exact_old IS NOT NULL AND inherited_old IS NOT NULL
            AND exact_old IS DISTINCT FROM inherited_old
    ) AS old_value_differs
FROM complete_sheets LEFT JOIN targets USING (sheet_id)
GROUP BY sheet_id
