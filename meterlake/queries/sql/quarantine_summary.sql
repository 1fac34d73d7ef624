SELECT table_name, rule_id, reason, count(*) AS row_count
FROM (
    SELECT 'bronze_' || source_name AS table_name, rule_id, reason FROM ${bronze_snapshot_ingest}
    UNION ALL SELECT 'silver_usage_events', rule_id, reason FROM ${silver_event_quarantine}
    UNION ALL SELECT 'late_events', rule_id, reason FROM ${late_quarantine}
)
WHERE rule_id IS NOT NULL GROUP BY 1, 2, 3
