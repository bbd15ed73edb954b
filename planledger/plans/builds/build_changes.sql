WITH named AS (
    SELECT d.*, setting_name, setting_group,
        coalesce(regexp_full_match(setting_name, 'static_tier_[123]'), false) AS is_tier,
        [nullif(value_new, 'NO_VALUE'), nullif(value_old, 'NO_VALUE')] AS texts,
        [
            CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]{1,15}([.][0-9]*)?|[.][0-9]+) *')
                THEN try_cast(text AS DECIMAL(18, 2))::VARCHAR END
            FOR text IN [value_new, value_old]
        ] AS amounts
    FROM build_details d LEFT JOIN setting_definitions USING (setting_id)
), decoded AS (
    SELECT * REPLACE (if(entity_type IN (1, 2) OR procedure_id < 0, NULL, procedure_id)
        AS procedure_id),
        if(is_tier, coalesce(amounts[1], texts[1]), texts[1]) AS new_value,
        if(is_tier, coalesce(amounts[2], texts[2]), texts[2]) AS old_value
    FROM named
), judged AS (
    SELECT *, CASE
        WHEN build_id NOT IN (SELECT build_id FROM builds) THEN 'unknown_build'
        WHEN NOT is_tier AND setting_group IS DISTINCT FROM 'configuration'
            THEN 'unsupported_setting'
        WHEN entity_type NOT IN (1, 2, 5, 6) OR is_tier AND entity_type <> 6
            THEN 'unsupported_level'
        WHEN entity_type IN (5, 6) AND procedure_id IS NULL THEN 'no_procedure'
        WHEN is_tier AND list_count(amounts) < list_count(texts) THEN 'bad_amount'
        WHEN lower(rtrim(new_value, ' ')) IS NOT DISTINCT FROM lower(rtrim(old_value, ' '))
            THEN 'no_change'
    END AS problem
    FROM decoded
)
SELECT detail_id, build_id, entity_type, entity_id, procedure_id, setting_name, new_value,
    old_value,
    CASE WHEN problem IS NOT NULL THEN NULL WHEN new_value IS NULL THEN 'delete'
        WHEN old_value IS NULL THEN 'insert' ELSE 'update' END AS operation,
    problem
FROM judged
