WITH cells AS (
    SELECT source_name, unnest(names) AS column_name, unnest(list_resize(fields, len(names))) AS cell
    FROM ${csv_split_lines} WHERE is_record
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(try_cast(cell AS DOUBLE)) THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d') AND cell >= '0001' THEN try_cast(cell AS DATE) END AS day
    FROM cells
)
SELECT source_name, column_name,
    CASE count(cell) WHEN 0 THEN 'string' WHEN count(number) THEN 'numeric'
        WHEN count(*) FILTER (cell IN ('True', 'False')) THEN 'boolean' WHEN count(day) THEN 'date' ELSE 'string' END
        AS inferred_type,
    count(*) - count(cell) AS null_count, ((20000 * null_count + count(*)) // (2 * count(*))) / 100 AS null_pct,
    count(DISTINCT cell) AS distinct_values, list_sort(list_distinct(list(cell)))[:4] AS examples,
    CASE WHEN inferred_type = 'numeric' THEN min(number) END AS min_number,
    CASE WHEN inferred_type = 'numeric' THEN max(number) END AS max_number,
    CASE WHEN inferred_type = 'numeric' THEN avg(number) END AS mean_number,
    CASE WHEN inferred_type = 'date' THEN min(day) END AS min_date,
    CASE WHEN inferred_type = 'date' THEN max(day) END AS max_date
FROM typed GROUP BY 1, 2
