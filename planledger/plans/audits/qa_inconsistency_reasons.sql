-- uses: audited_entities
SELECT entity_type, entity_id, procedure_id, client_id,
    CASE
        WHEN provider_key IN ('standard', 'dynamic') IS NOT TRUE THEN 'unknown_provider'
        WHEN show_key IN ('true', 'false') IS NOT TRUE THEN 'unknown_show_flag'
        WHEN provider_key = 'dynamic' AND show_key = 'false' THEN 'hidden_dynamic'
        WHEN priced THEN 'leftover_amounts'
        WHEN provider_key = 'standard' THEN 'static_without_amounts'
        ELSE 'dynamic_parameter_missing' END AS reason,
    provider_source, show_source
FROM audited_entities
WHERE incentive_type = 0
