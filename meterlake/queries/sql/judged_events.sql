-- Every raw event with the reason for which it is rejected, if any, and its master data.
SELECT e.*, o.org_name, o.industry, o.plan_tier, o.hq_region, r.resource_state, r.resource_has_pii,
    CASE
        WHEN event_id IS NULL THEN 'null_event_id'
        WHEN row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, source_file, line_no) > 1
            THEN 'duplicate_event_id'
        WHEN event_ts IS NULL THEN 'invalid_time'
        WHEN cost_usd_increment < -0.01 THEN 'cost_below_floor'
        WHEN cost_usd_increment IS NULL THEN 'missing_cost'
        WHEN o.org_id IS NULL THEN 'unknown_org'
        WHEN r.resource_id IS NULL THEN 'unknown_resource'
    END AS reason
FROM ${timed_events} e
LEFT JOIN (SELECT * FROM ${silver_org_history} WHERE is_current) o ON e.org_id = o.org_id
LEFT JOIN ${silver_resources} r ON e.resource_id = r.resource_id
