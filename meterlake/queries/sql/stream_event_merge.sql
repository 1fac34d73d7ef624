SELECT event_id, event_time, org_id, resource_id, service, cloud_region, metric, value_raw, unit, cost_usd_increment,
    schema_version, carbon_kg, genai_tokens, ingest_ts, source_file, line_no
FROM ${timed_events} WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, source_file, line_no) = 1
