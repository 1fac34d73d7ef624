SELECT 'usage_events' AS table_name, count(*) AS row_count, count(*) - count(DISTINCT [event_id]) AS duplicate_keys
FROM usage_events
UNION ALL
SELECT table_name, count(key), count(key) - count(DISTINCT (ingest_date, key)) FILTER (key IS NOT NULL)
FROM unnest(['customer_orgs', 'org_users', 'cloud_resources', 'billing_monthly', 'support_tickets',
    'marketing_touches', 'nps_surveys']) sources(table_name)
LEFT JOIN ${snapshot_rows} USING (table_name) GROUP BY 1
