SELECT org_id, event_date AS usage_date, service, round(sum(cost_usd), 6) AS daily_cost_usd, sum(requests) AS requests,
    round(sum(cpu_hours), 6) AS cpu_hours, round(sum(storage_gb_hours), 6) AS storage_gb_hours,
    trunc(coalesce(sum(genai_tokens), 0))::BIGINT AS genai_tokens, round(coalesce(sum(carbon_kg), 0), 6) AS carbon_kg,
    count(*) AS events, count(*) FILTER (flag_value_unparseable) AS events_value_unparseable,
    max(schema_version) AS max_schema_version, any_value(org_name) AS org_name, any_value(plan_tier) AS plan_tier
FROM ${valid_events} GROUP BY 1, 2, 3
