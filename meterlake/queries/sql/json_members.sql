-- Each JSON record's keys and values, last first, so that a search finds the last of a repeated key.
WITH records AS (
    SELECT *,
        CASE WHEN json_valid(line_text) THEN CASE WHEN json_type(line_text) = 'OBJECT' THEN line_text END END AS body
    FROM usage_lines WHERE trim(line_text, ' ') != ''
)
SELECT * EXCLUDE (body), body IS NOT NULL AS is_object, list_reverse(json_keys(body)) AS keys,
    list_reverse(json_extract_string(body, '$.*')) AS texts, list_reverse(json_type(body, '$.*')) AS kinds
FROM records
