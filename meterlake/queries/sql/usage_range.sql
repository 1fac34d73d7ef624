WITH mart AS ${daily_usage}
SELECT row_number() OVER (ORDER BY usage_date DESC, service NULLS LAST)::INT AS row_no, org_id, usage_date, service,
    daily_cost_usd, requests, cpu_hours, storage_gb_hours, genai_tokens, events
FROM mart
WHERE org_id = (SELECT org_id FROM mart GROUP BY 1 ORDER BY sum(events) DESC, org_id LIMIT 1)
    AND usage_date BETWEEN DATE '2025-08-05' AND DATE '2025-08-07'
