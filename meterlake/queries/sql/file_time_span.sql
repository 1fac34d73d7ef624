SELECT *, min(span_days) OVER () AS min_span_days, avg(span_days) OVER () AS mean_span_days,
    count(*) FILTER (is_wide) OVER () AS wide_files
FROM (
    SELECT source_file, count(*) AS row_count, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
        (last_ts::DATE - first_ts::DATE)::INT AS span_days,
        coalesce(last_ts >= first_ts + INTERVAL 50 DAY, false) AS is_wide
    FROM ${timed_events} GROUP BY 1
)
