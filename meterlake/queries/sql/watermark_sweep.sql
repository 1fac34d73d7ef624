WITH events AS ${lagged_line_events},
ids AS (SELECT event_id, min(days_behind) AS days_behind FROM events WHERE is_keyed GROUP BY 1),
counts AS (
    SELECT delay_days, (SELECT count(*) FROM events) AS landing_rows,
        (SELECT count(*) FROM ids WHERE days_behind < delay_days) AS bronze_ids,
        (SELECT count(*) - count(DISTINCT event_id) FROM events WHERE is_keyed) AS duplicate_copies,
        (SELECT count(*) FROM ids WHERE days_behind >= delay_days) AS late_ids,
        (SELECT count(*) FROM events WHERE NOT is_keyed) AS without_key_or_time
    FROM unnest([1, 7, 30, 62]) delays(delay_days)
)
SELECT *, ((2000 * late_ids + landing_rows) // nullif(2 * landing_rows, 0)) / 10 AS late_pct, true AS balanced
FROM counts
