WITH orgs AS (SELECT org_id FROM customer_orgs WHERE org_id IS NOT NULL),
resources AS ${silver_resources},
mentions AS (
    SELECT 'usage_events' AS table_name, org_id FROM usage_events
    UNION ALL SELECT 'org_users', org_id FROM ${silver_users}
    UNION ALL SELECT 'cloud_resources', org_id FROM resources
    UNION ALL SELECT 'support_tickets', org_id FROM ${silver_tickets}
    UNION ALL SELECT 'marketing_touches', org_id FROM ${current_touches}
    UNION ALL SELECT 'nps_surveys', org_id FROM ${current_responses}
    UNION ALL (
        SELECT 'billing_monthly', org_id FROM billing_monthly WHERE invoice_id IS NOT NULL
        QUALIFY ingest_date = max(ingest_date) OVER ()
            AND row_number() OVER (PARTITION BY ingest_date, invoice_id ORDER BY source_file, line_no) = 1)
)
SELECT t.table_name, 'unknown_org' AS check_name, count(m.table_name) AS checked_rows,
    count(m.table_name) FILTER (org_id IS NULL OR org_id NOT IN (FROM orgs)) AS failed_rows
FROM unnest(['usage_events', 'org_users', 'cloud_resources', 'billing_monthly', 'support_tickets',
    'marketing_touches', 'nps_surveys']) t(table_name)
LEFT JOIN mentions m ON t.table_name = m.table_name GROUP BY 1
UNION ALL
SELECT 'usage_events', unnest(['unknown_resource', 'org_mismatch', 'service_mismatch', 'region_mismatch']),
    unnest([count(*), count(r.resource_id), count(r.resource_id), count(r.resource_id)]),
    unnest([count(*) - count(r.resource_id), count(*) FILTER (e.org_id != r.org_id),
        count(*) FILTER (lower(trim(e.service, ' ')) != r.service),
        count(*) FILTER (lower(trim(e.cloud_region, ' ')) != r.cloud_region)])
FROM usage_events e LEFT JOIN resources r ON e.resource_id = r.resource_id
