SELECT event_id, count(*) AS copies, min(event_ts) AS earliest_ts, max(event_ts) AS latest_ts,
    min(cost_usd_increment) AS min_cost_usd, max(cost_usd_increment) AS max_cost_usd,
    first(cost_usd_increment ORDER BY ingest_ts, source_file, line_no) AS first_cost_usd
FROM ${timed_events} WHERE event_id IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT (event_ts, cost_usd_increment)) > 1
