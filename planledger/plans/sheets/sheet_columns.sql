-- uses: required_headers
WITH found AS (
    SELECT sheet_id, lower(rtrim(header, ' ')) AS column_key, arg_min(header, place) AS found_name
    FROM (
        SELECT sheet_id, unnest(headers) AS header, generate_subscripts(headers, 1) AS place
        FROM import_sheets
    )
    WHERE header IS NOT NULL
    GROUP BY ALL
), wanted AS (
    SELECT sheet_id, unnest((SELECT list(required_name) FROM required_headers)) AS required_name
    FROM import_sheets
)
SELECT sheet_id, column_key, required_name, found_name,
    CASE WHEN required_name IS NULL THEN 'extra' WHEN found_name IS NULL THEN 'missing'
        ELSE 'match' END AS status
FROM (SELECT *, lower(required_name) AS column_key FROM wanted)
FULL JOIN found USING (sheet_id, column_key)
