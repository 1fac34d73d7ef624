WITH sent AS (SELECT * EXCLUDE (event_ts, event_date, usage_value) FROM ${line_events}),
gold AS (WITH usage_events AS (FROM sent) SELECT * FROM ${daily_usage})
SELECT count(g.events) AS gold_keys, count(r.events) AS raw_keys, count(*) - count(r.events) AS only_in_gold,
    count(*) - count(g.events) AS only_in_raw,
    round(max(abs(g.daily_cost_usd - r.cost_usd)), 6) AS max_diff_cost_usd,
    round(max(abs(g.requests - r.requests)), 6) AS max_diff_requests,
    round(max(abs(g.cpu_hours - r.cpu_hours)), 6) AS max_diff_cpu_hours,
    round(max(abs(g.storage_gb_hours - r.storage_gb_hours)), 6) AS max_diff_storage_gb_hours,
    round(max(abs(g.genai_tokens - r.genai_tokens)), 6) AS max_diff_genai_tokens,
    round(max(abs(g.carbon_kg - r.carbon_kg)), 6) AS max_diff_carbon_kg,
    max(abs(g.events - r.events)) AS max_diff_events
FROM gold g
FULL JOIN ${daily_usage_raw} r ON g.org_id = r.org_id AND g.usage_date::VARCHAR = r.usage_date AND g.service = r.service
