SELECT event_date AS usage_date, service, count(*) AS events, count(DISTINCT org_id) AS active_orgs,
    count(DISTINCT resource_id) AS active_resources, round(sum(requests), 6) AS requests,
    round(sum(cpu_hours), 6) AS cpu_hours, round(sum(storage_gb_hours), 6) AS storage_gb_hours,
    round(sum(cost_usd), 6) AS cost_usd, round(coalesce(sum(carbon_kg), 0), 6) AS carbon_kg,
    count(e.carbon_kg) AS events_with_carbon
FROM ${valid_events} e GROUP BY 1, 2
