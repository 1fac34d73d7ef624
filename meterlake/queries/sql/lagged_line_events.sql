-- The JSON records, with how many days each lies behind the newest time of deliveries two or more before its own.
WITH events AS ${line_events},
deliveries AS (
    SELECT d.ingest_ts, max(max(event_ts) FILTER (is_keyed))
        OVER (ORDER BY d.ingest_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS newest
    FROM (SELECT DISTINCT ingest_ts FROM usage_lines) d LEFT JOIN events USING (ingest_ts) GROUP BY 1
)
SELECT events.*, coalesce((epoch_us(newest) - epoch_us(event_ts)) // 86400000000, 0) AS days_behind
FROM events JOIN deliveries USING (ingest_ts)
