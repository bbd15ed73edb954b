-- uses: folded_rows
SELECT client_key AS client_name, code_key AS treatment_code, count(*) AS estimated_rows
FROM folded_rows
WHERE modify_type IS NOT NULL AND client_key IS NOT NULL AND code_key IS NOT NULL
GROUP BY client_key, code_key
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
