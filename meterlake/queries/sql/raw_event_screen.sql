SELECT source_file, line_no, verdict, event_id, CASE WHEN verdict = 'accepted' THEN cost END AS cost_usd
FROM ${screened_lines}
