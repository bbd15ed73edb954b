-- uses: changes
SELECT * FROM changes
QUALIFY row_number() OVER (PARTITION BY build_id, target ORDER BY detail_id DESC) = 1
