-- The CSV records with each field in the canonical text of its type, null if it does not fit, and their verdicts.
WITH typed AS (
    SELECT *, list_transform(range(1, len(names) + 1), lambda i: CASE
        WHEN types[i] = 's' THEN fields[i]
        WHEN types[i] = 'b' THEN CASE WHEN lower(fields[i]) IN ('true', 'false') THEN lower(fields[i]) END
        WHEN types[i] = 'd' THEN CASE WHEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d') AND fields[i] >= '0001'
            THEN try_cast(fields[i] AS DATE)::VARCHAR END
        WHEN NOT regexp_full_match(fields[i], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN NULL
        WHEN types[i] = 'm' THEN try_cast(fields[i] AS DECIMAL(12, 2))::VARCHAR
        WHEN isfinite(try_cast(fields[i] AS DOUBLE)) THEN try_cast(fields[i] AS DOUBLE)::VARCHAR END) AS v
    FROM ${csv_split_lines} WHERE is_record
), keyed AS (
    SELECT *, if(key_width = 1, v[1], v[1] || '|' || v[2]) AS natural_key,
        len(fields) != len(names) OR list_count(v) != list_count(fields) AS is_malformed
    FROM typed
)
SELECT *, CASE WHEN is_malformed THEN 'B00' WHEN natural_key IS NULL THEN 'B01'
    WHEN row_number() OVER (PARTITION BY source_name, ingest_date, natural_key ORDER BY source_file, line_no) > 1
        THEN 'B02' END AS rule_id
FROM keyed
