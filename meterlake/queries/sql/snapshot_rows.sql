-- The rows of all snapshots, each with its natural key as a list and its other fields as text.
SELECT 'customer_orgs' AS table_name, ingest_date, source_file, line_no, [org_id] AS key,
    json_array(org_name, industry, hq_region, plan_tier, is_enterprise, signup_date, sales_rep, lifecycle_stage,
        marketing_source, if(isfinite(nps_score), nps_score, NULL)) AS content
FROM customer_orgs
UNION ALL
SELECT 'org_users', ingest_date, source_file, line_no, [user_id],
    json_array(org_id, email, user_role, active, created_at, last_login)
FROM org_users
UNION ALL
SELECT 'cloud_resources', ingest_date, source_file, line_no, [resource_id],
    json_array(org_id, service, cloud_region, created_at, resource_state, tags_json)
FROM cloud_resources
UNION ALL
SELECT 'billing_monthly', ingest_date, source_file, line_no, [invoice_id],
    json_array(org_id, billing_month, subtotal, credits, taxes, currency,
        if(isfinite(exchange_rate_to_usd), exchange_rate_to_usd, NULL))
FROM billing_monthly
UNION ALL
SELECT 'support_tickets', ingest_date, source_file, line_no, [ticket_id],
    json_array(org_id, category, severity, created_at, resolved_at, if(isfinite(csat), csat, NULL), sla_breached)
FROM support_tickets
UNION ALL
SELECT 'marketing_touches', ingest_date, source_file, line_no, [touch_id],
    json_array(org_id, campaign, channel, touch_date, clicked, converted)
FROM marketing_touches
UNION ALL
SELECT 'nps_surveys', ingest_date, source_file, line_no, [org_id, survey_date::VARCHAR],
    json_array(if(isfinite(nps_score), nps_score, NULL), survey_comment)
FROM nps_surveys
