WITH events AS ${lagged_line_events}
SELECT 'Q01' AS rule_id, 'no_key_or_time' AS reason, event_id, event_ts, line_text, source_file, line_no
FROM events WHERE NOT is_keyed
UNION ALL (
    SELECT 'L01', 'late', event_id, event_ts, line_text, source_file, line_no FROM events WHERE is_keyed
    QUALIFY min(days_behind) OVER (PARTITION BY event_id) >= 62
        AND row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, source_file, line_no) = 1
)
