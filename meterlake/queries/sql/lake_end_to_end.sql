WITH admitted AS (SELECT * FROM ${csv_typed_records} WHERE rule_id IS NULL),
stored AS (SELECT * EXCLUDE (event_ts, event_date, usage_value) FROM ${first_timely_events})
SELECT * FROM (
    WITH usage_events AS (FROM stored),
    customer_orgs AS (
        SELECT * FROM ${csv_typed_scan} SEMI JOIN admitted USING (source_file, line_no)
    ), cloud_resources AS (
        SELECT v[1] AS resource_id, v[2] AS org_id, v[3] AS service, v[4] AS cloud_region, v[5]::DATE AS created_at,
            v[6] AS resource_state, v[7] AS tags_json, ingest_date, source_file, line_no
        FROM admitted WHERE source_name = 'cloud_resources'
    )
    SELECT d.* EXCLUDE (max_schema_version), anomalous_events, cost_14d_usd
    FROM ${daily_usage} d
    JOIN ${cost_anomaly_mart} a
        ON d.org_id = a.org_id AND d.usage_date = a.usage_date AND d.service IS NOT DISTINCT FROM a.service
    LEFT JOIN ${trailing_cost} t ON d.org_id = t.org_id AND d.service IS NOT DISTINCT FROM t.service
)
