-- uses: live_values
-- The own values under one text key per target, which makes joins on targets short.
SELECT concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name) AS target,
    value AS live_value, lower(rtrim(value, ' ')) AS live_key
FROM live_values
