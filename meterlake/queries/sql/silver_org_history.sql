WITH admitted AS (
    SELECT * REPLACE (
        lower(trim(hq_region, ' ')) AS hq_region, lower(trim(plan_tier, ' ')) AS plan_tier,
        CASE WHEN isfinite(nps_score) THEN nps_score END AS nps_score)
    FROM customer_orgs WHERE org_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_date, org_id ORDER BY source_file, line_no) = 1
), cleaned AS (
    SELECT * REPLACE (CASE WHEN abs(nps_score) <= 100 THEN nps_score END AS nps_score),
        abs(nps_score) > 100 AS flag_nps_out_of_range,
        (plan_tier = 'enterprise') != is_enterprise AS flag_plan_incoherent
    FROM admitted
), changes AS (
    SELECT *, sha256(array_to_string(list_transform(
        [org_name, industry, hq_region, plan_tier, is_enterprise::VARCHAR, signup_date::VARCHAR, sales_rep,
            lifecycle_stage, marketing_source, nps_score::VARCHAR],
        lambda field: coalesce(field, '∅')), '||')) AS record_hash
    FROM cleaned
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY org_id ORDER BY ingest_date)
)
SELECT org_id, org_name, industry, hq_region, plan_tier, is_enterprise, signup_date, sales_rep, lifecycle_stage,
    marketing_source, nps_score, flag_nps_out_of_range, flag_plan_incoherent, record_hash, ingest_date AS valid_from,
    lead(ingest_date) OVER (PARTITION BY org_id ORDER BY ingest_date) AS valid_to, valid_to IS NULL AS is_current
FROM changes
