SELECT source_name, source_file, line_text AS header, len(fields) = len(names) AS width_matches,
    list_filter(names, lambda name, i: fields[i] IS DISTINCT FROM name) AS unmatched_columns
FROM ${csv_split_lines} WHERE is_header
