SELECT event_id, event_time, event_ts, org_id, resource_id, service, cloud_region, metric, value_raw, usage_value, unit,
    cost_usd_increment, schema_version, carbon_kg, genai_tokens, is_corrupt, source_file, line_no
FROM ${line_events}
