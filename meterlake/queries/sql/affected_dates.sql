SELECT ingest_ts, event_date, count(*) AS new_rows, (sum(count(*)) OVER in_turn)::BIGINT AS rows_to_rebuild,
    row_number() OVER in_turn = 1 AS is_new_date
FROM ${timed_events} WHERE event_ts IS NOT NULL GROUP BY 1, 2
WINDOW in_turn AS (PARTITION BY event_date ORDER BY ingest_ts)
