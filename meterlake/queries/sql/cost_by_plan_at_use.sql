SELECT event_date AS usage_date, v.org_id IS NOT NULL AS has_version, v.plan_tier, v.lifecycle_stage,
    count(*) AS events, count(DISTINCT e.org_id) AS orgs, round(sum(cost_usd), 6) AS cost_usd
FROM ${valid_events} e
ASOF LEFT JOIN ${silver_org_history} v ON e.org_id = v.org_id AND e.event_date >= v.valid_from
GROUP BY 1, 2, 3, 4
