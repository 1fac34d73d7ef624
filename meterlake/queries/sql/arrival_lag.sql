WITH firsts AS (
    SELECT * FROM ${timed_events} WHERE event_id IS NOT NULL AND event_ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, source_file, line_no) = 1
)
SELECT *, sum(events) OVER (ORDER BY lag_days) / sum(events) OVER () AS cumulative_share
FROM (
    SELECT floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 86400e6)::INT AS lag_days, count(*) AS events
    FROM firsts GROUP BY 1
)
