WITH parsed AS (
    SELECT *,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?[0-9]{1,15} *')
                THEN try_cast(cell AS INTEGER) END
            FOR cell IN [di_savings, di_max_incentive, di_min_incentive]
        ] AS whole,
        [
            CASE WHEN regexp_full_match(cell, ' *[+-]?([0-9]{1,15}([.][0-9]*)?|[.][0-9]+) *')
                THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [static_tier_1, static_tier_2, static_tier_3]
        ] AS tier,
        coalesce(di_savings, di_max_incentive, di_min_incentive) IS NULL AS no_parameters,
        coalesce(static_tier_1, static_tier_2, static_tier_3) IS NULL AS no_tiers
    FROM import_rows
    WHERE modify_type IS NOT NULL
)
SELECT row_id, sheet_id,
    (di_savings IS NULL OR whole[1] BETWEEN 0 AND 100) IS TRUE AS savings_ok,
    (di_max_incentive IS NULL OR whole[2] >= 0) IS TRUE AS max_ok,
    (di_min_incentive IS NULL OR whole[3] >= 0) IS TRUE AS min_ok,
    (static_tier_1 IS NULL OR tier[1] >= 0) IS TRUE AS tier1_ok,
    (static_tier_2 IS NULL OR tier[2] >= 0) IS TRUE AS tier2_ok,
    (static_tier_3 IS NULL OR tier[3] >= 0) IS TRUE AS tier3_ok,
    CASE lower(rtrim(incentive_type, ' '))
        WHEN 'cto' THEN no_parameters AND no_tiers
        WHEN 'dynamic' THEN whole[1] IS NOT NULL AND whole[2] > whole[3] AND no_tiers
        WHEN 'static' THEN no_parameters AND tier[1] IS NOT NULL
            AND (static_tier_2 IS NULL OR tier[2] IS NOT NULL)
            AND (static_tier_3 IS NULL OR tier[3] IS NOT NULL)
        ELSE incentive_type IS NOT NULL END IS TRUE AS parameters_ok
FROM parsed
