SELECT 'customer_orgs' AS table_name, unnest(['nps_null', 'nps_out_of_range', 'plan_incoherent']) AS check_name,
    unnest([count(*) - count(*) FILTER (isfinite(nps_score)),
        count(*) FILTER (isfinite(nps_score) AND abs(nps_score) > 100),
        count(*) FILTER (coalesce(plan_tier = 'enterprise', false) != coalesce(is_enterprise, false))]) AS hits,
    count(*) AS checked_rows
FROM (FROM customer_orgs QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'org_users', unnest(['login_null', 'login_before_creation']),
    unnest([count(*) - count(last_login), count(*) FILTER (last_login < created_at)]), count(*)
FROM (FROM org_users QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'cloud_resources', unnest(['tags_null', 'tags_pii']),
    unnest([count(*) - count(tags_json), count(*) FILTER (contains(tags_json, 'pii:true'))]), count(*)
FROM (FROM cloud_resources QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'support_tickets',
    unnest(['csat_null', 'csat_out_of_range', 'unresolved', 'resolved_before_creation', 'sla_breached', 'critical']),
    unnest([count(*) - count(*) FILTER (isfinite(csat)), count(*) FILTER (isfinite(csat) AND csat NOT BETWEEN 1 AND 5),
        count(*) - count(resolved_at), count(*) FILTER (resolved_at < created_at), count(*) FILTER (sla_breached),
        count(*) FILTER (severity = 'critical')]), count(*)
FROM (FROM support_tickets QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'marketing_touches', 'converted_without_click', count(*) FILTER (converted AND NOT coalesce(clicked, false)),
    count(*)
FROM (FROM marketing_touches QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'nps_surveys', unnest(['nps_null', 'comment_null']),
    unnest([count(*) - count(*) FILTER (isfinite(nps_score)), count(*) - count(survey_comment)]), count(*)
FROM (FROM nps_surveys QUALIFY ingest_date = max(ingest_date) OVER ())
UNION ALL
SELECT 'billing_monthly', unnest(['credits_null', 'subtotal_negative', 'taxes_negative']),
    unnest([count(*) - count(credits), count(*) FILTER (subtotal < 0), count(*) FILTER (taxes < 0)]), count(*)
FROM (FROM billing_monthly QUALIFY ingest_date = max(ingest_date) OVER ())
