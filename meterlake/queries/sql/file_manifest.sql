SELECT table_name, source_file, count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS total_bytes,
    sha256(string_agg(line_text || chr(10), '' ORDER BY line_no)) AS sha256
FROM (
    SELECT 'csv_lines' AS table_name, source_file, line_no, line_text FROM csv_lines
    UNION ALL SELECT 'usage_lines', source_file, line_no, line_text FROM usage_lines
)
GROUP BY 1, 2
