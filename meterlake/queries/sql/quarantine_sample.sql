SELECT row_number() OVER (ORDER BY event_id NULLS LAST, source_file, line_no, reason)::INT AS row_no, rule_id, reason,
    event_id, event_time, org_id, resource_id, cost_usd_increment,
    regexp_extract(source_file, '[^/]*$') AS file_name, line_no
FROM ${silver_event_quarantine} QUALIFY row_no <= 10
