SELECT org_id, left(sent_time, 10) AS usage_date, lower(trim(coalesce(nullif(service, ''), 'unknown'), ' ')) AS service,
    round(sum(cost), 6) AS cost_usd,
    round(coalesce(sum(amount) FILTER (metric = 'requests'), 0), 6) AS requests,
    round(coalesce(sum(amount) FILTER (metric = 'cpu_hours'), 0), 6) AS cpu_hours,
    round(coalesce(sum(amount) FILTER (metric = 'storage_gb_hours'), 0), 6) AS storage_gb_hours,
    round(coalesce(sum(tokens), 0), 6) AS genai_tokens, round(coalesce(sum(carbon), 0), 6) AS carbon_kg,
    count(*) AS events
FROM ${screened_lines} WHERE verdict = 'accepted' GROUP BY 1, 2, 3
