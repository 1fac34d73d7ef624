-- The lines of the seven sources as text fields. A schema's letters stand for string, boolean, date, number and money.
WITH sources(source_name, key_width, types, names) AS (VALUES
    ('customer_orgs', 1, 'sssssbdsssn', ['org_id', 'org_name', 'industry', 'hq_region', 'plan_tier', 'is_enterprise',
        'signup_date', 'sales_rep', 'lifecycle_stage', 'marketing_source', 'nps_score']),
    ('org_users', 1, 'ssssbdd', ['user_id', 'org_id', 'email', 'user_role', 'active', 'created_at', 'last_login']),
    ('cloud_resources', 1, 'ssssdss', ['resource_id', 'org_id', 'service', 'cloud_region', 'created_at',
        'resource_state', 'tags_json']),
    ('billing_monthly', 1, 'ssdmmmsn', ['invoice_id', 'org_id', 'billing_month', 'subtotal', 'credits', 'taxes',
        'currency', 'exchange_rate_to_usd']),
    ('support_tickets', 1, 'ssssddnb', ['ticket_id', 'org_id', 'category', 'severity', 'created_at', 'resolved_at',
        'csat', 'sla_breached']),
    ('marketing_touches', 1, 'ssssdbb', ['touch_id', 'org_id', 'campaign', 'channel', 'touch_date', 'clicked',
        'converted']),
    ('nps_surveys', 2, 'sdns', ['org_id', 'survey_date', 'nps_score', 'survey_comment'])
)
SELECT *, NOT is_header AND trim(line_text, ' ') != '' AS is_record,
    list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')) AS fields
FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY source_file) AS is_header FROM csv_lines)
JOIN sources USING (source_name)
