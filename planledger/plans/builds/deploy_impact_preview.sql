-- uses: audited_entities, audit_after_deploy
SELECT entity_type, entity_id, b.procedure_id, b.client_id, b.incentive_type AS type_before,
    a.incentive_type AS type_after,
    CASE WHEN type_after = 0 THEN 'breaks' WHEN type_before = 0 THEN 'repairs'
        ELSE 'switches' END AS effect
FROM audited_entities b JOIN audit_after_deploy a USING (entity_type, entity_id)
WHERE b.procedure_id IS NOT DISTINCT FROM a.procedure_id AND type_before <> type_after
