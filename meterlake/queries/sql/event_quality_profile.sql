SELECT count(*) AS row_count, count(DISTINCT source_file) AS files, count(DISTINCT event_id) AS distinct_ids,
    count(event_id) - distinct_ids AS duplicate_ids, count(DISTINCT org_id) AS orgs,
    count(DISTINCT resource_id) AS resources, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    count(DISTINCT event_date) AS event_days, row_count / nullif(files, 0) AS rows_per_file,
    row_count / nullif(event_days, 0) AS rows_per_day, count(*) - count(value_raw) AS value_null,
    count(value_raw) - count(usage_value) AS value_unparseable, count(*) - count(unit) AS unit_null,
    count(unit) FILTER (unit IS DISTINCT FROM CASE metric WHEN 'requests' THEN 'count' WHEN 'cpu_hours' THEN 'hours'
        WHEN 'storage_gb_hours' THEN 'gb_hours' END) AS unit_mismatch,
    count(*) FILTER (cost_usd_increment < 0) AS cost_negative,
    count(*) FILTER (cost_usd_increment < -0.01) AS cost_below_floor,
    coalesce(list_sort(list_distinct(list(service) FILTER (genai_tokens IS NOT NULL))), []) AS token_services
FROM ${timed_events}
