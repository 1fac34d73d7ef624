WITH e AS ${valid_events}, t AS ${silver_tickets}, b AS ${silver_billing}, u AS ${silver_users},
    r AS ${current_responses}, m AS ${current_touches}
SELECT org_id, plan_tier, lifecycle_stage,
    (SELECT count(*) FROM e WHERE e.org_id = o.org_id) AS events,
    round(coalesce((SELECT sum(cost_usd) FROM e WHERE e.org_id = o.org_id), 0), 6) AS usage_cost_usd,
    coalesce((SELECT sum(total_usd) FROM b WHERE b.org_id = o.org_id), 0)::DECIMAL(28, 2) AS revenue_usd,
    (SELECT count(*) FROM u WHERE u.org_id = o.org_id AND active) AS active_users,
    (SELECT count(*) FROM t WHERE t.org_id = o.org_id) AS tickets,
    (SELECT count(*) FROM t WHERE t.org_id = o.org_id AND sla_breached) AS sla_breaches,
    (SELECT avg(csat) FROM t WHERE t.org_id = o.org_id) AS avg_csat,
    (SELECT avg(r.nps_score) FROM r WHERE r.org_id = o.org_id) AS avg_survey_nps,
    (SELECT count(*) FROM m WHERE m.org_id = o.org_id AND converted) AS conversions
FROM ${silver_org_history} o WHERE is_current
