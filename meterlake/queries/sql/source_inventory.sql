WITH repeats AS (
    SELECT source_name, count(*) - count(DISTINCT (ingest_date, natural_key)) AS copies
    FROM ${csv_typed_records} WHERE natural_key IS NOT NULL GROUP BY 1
)
SELECT source_name, count(DISTINCT source_file) AS file_count, sum(strlen(line_text) + 1)::BIGINT AS total_bytes,
    count(*) FILTER (is_record) AS record_count, max(len(names))::INT AS column_count,
    coalesce(max(copies), 0) AS duplicate_keys
FROM ${csv_split_lines} LEFT JOIN repeats USING (source_name) GROUP BY 1
UNION ALL
SELECT 'usage_lines', count(DISTINCT source_file), coalesce(sum(strlen(line_text) + 1), 0)::BIGINT,
    count(*) FILTER (trim(line_text, ' ') != ''), 13,
    (SELECT count(event_id) - count(DISTINCT event_id) FROM ${line_events})
FROM usage_lines
