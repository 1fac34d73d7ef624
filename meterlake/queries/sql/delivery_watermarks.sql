-- The figures of each ingested batch that follow from its input alone.
WITH events AS (SELECT * FROM ${line_events} WHERE is_keyed),
deliveries AS (
    SELECT ingest_ts, count(*) AS input_rows,
        (SELECT date_trunc('millisecond', max(event_ts)) FROM events e WHERE e.ingest_ts = l.ingest_ts) AS max_event_ts
    FROM usage_lines l GROUP BY 1
), marked AS (
    SELECT *, (row_number() OVER in_turn - 1)::INT AS batch_no,
        max(max_event_ts) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 62 DAY
            AS watermark_ts,
        max(max_event_ts) OVER (in_turn ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) - INTERVAL 62 DAY
            AS late_until
    FROM deliveries WINDOW in_turn AS (ORDER BY ingest_ts)
)
SELECT batch_no, input_rows, max_event_ts, watermark_ts,
    (SELECT count(*) FROM events e WHERE e.ingest_ts = m.ingest_ts AND event_ts <= late_until) AS late_rows
FROM marked m
