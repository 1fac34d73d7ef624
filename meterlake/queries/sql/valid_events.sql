-- The Silver events, with the place where each arrived.
WITH cleaned AS (
    SELECT * REPLACE (
        lower(trim(service, ' ')) AS service, lower(trim(cloud_region, ' ')) AS cloud_region,
        lower(trim(metric, ' ')) AS metric), unit AS sent_unit
    FROM ${judged_events} WHERE reason IS NULL
)
SELECT event_id, event_ts, event_date, org_id, resource_id, service, cloud_region, metric, value_raw, usage_value,
    coalesce(sent_unit, CASE metric WHEN 'requests' THEN 'count' WHEN 'cpu_hours' THEN 'hours'
        WHEN 'storage_gb_hours' THEN 'gb_hours' END) AS unit,
    coalesce(schema_version, 1) AS schema_version, cost_usd_increment AS cost_usd,
    if(metric = 'requests', coalesce(usage_value, 0), 0) AS requests,
    if(metric = 'cpu_hours', coalesce(usage_value, 0), 0) AS cpu_hours,
    if(metric = 'storage_gb_hours', coalesce(usage_value, 0), 0) AS storage_gb_hours,
    carbon_kg, genai_tokens, value_raw IS NOT NULL AND usage_value IS NULL AS flag_value_unparseable,
    sent_unit IS NULL AND metric IS NOT NULL AS flag_unit_derived, cost_usd < 0 AS flag_cost_negative,
    org_name, industry, plan_tier, hq_region, resource_state, resource_has_pii, ingest_ts, source_file
FROM cleaned
