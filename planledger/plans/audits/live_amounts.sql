-- uses: live_tiers
SELECT entity_id, setting_name, a.*
FROM incentive_amounts a JOIN live_tiers USING (tier_id)
WHERE is_active AND amount IS NOT NULL AND procedure_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tier_id, procedure_id ORDER BY amount_id DESC) = 1
