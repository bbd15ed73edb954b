-- uses: build_changes
-- The usable details with their build, a text key for their target, and their folded values.
SELECT * EXCLUDE (problem),
    concat(entity_type, '/', entity_id, '/', procedure_id, '/', setting_name) AS target,
    regexp_full_match(setting_name, 'static_tier_[123]') AS is_tier,
    NOT is_deployed AND date_last_rolled_back IS NULL AS is_pending,
    lower(rtrim(new_value, ' ')) AS new_key,
    lower(rtrim(old_value, ' ')) AS old_key
FROM build_changes JOIN builds USING (build_id)
WHERE problem IS NULL
