SELECT v[1] AS org_id, v[2] AS org_name, v[3] AS industry, v[4] AS hq_region, v[5] AS plan_tier,
    v[6]::BOOLEAN AS is_enterprise, v[7]::DATE AS signup_date, v[8] AS sales_rep, v[9] AS lifecycle_stage,
    v[10] AS marketing_source, v[11]::DOUBLE AS nps_score, CASE WHEN is_malformed THEN line_text END AS corrupt_record,
    ingest_date, source_file, line_no
FROM ${csv_typed_records} WHERE source_name = 'customer_orgs'
