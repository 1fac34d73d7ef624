WITH admitted AS (
    SELECT table_name AS source_name, key[1] AS natural_key, ingest_date, source_file, line_no
    FROM ${snapshot_rows} WHERE natural_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name, ingest_date, key ORDER BY source_file, line_no) = 1
), stored AS (
    SELECT 'dim_org' AS table_name, 'customer_orgs' AS source_name, org_id AS natural_key, valid_from AS key_date,
        valid_from AS ingest_date
    FROM ${silver_org_history}
    UNION ALL
    SELECT 'fact_billing', 'billing_monthly', invoice_id, billing_month, ingest_date FROM ${bronze_billing_months}
    UNION ALL
    SELECT if(source_name = 'org_users', 'dim_user', 'dim_resource'), source_name, natural_key, NULL, ingest_date
    FROM admitted WHERE source_name IN ('org_users', 'cloud_resources')
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY source_name)
)
SELECT table_name, natural_key, key_date, ingest_date, source_file, line_no
FROM stored JOIN admitted USING (source_name, natural_key, ingest_date)
