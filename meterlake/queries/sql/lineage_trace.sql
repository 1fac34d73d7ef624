SELECT source_file, count(*) AS landed_rows, count(*) - count(reason) AS silver_rows,
    count(reason) AS quarantined_rows,
    count(DISTINCT (org_id, event_date, lower(trim(service, ' ')))) FILTER (reason IS NULL) AS gold_rows,
    count(DISTINCT event_date) FILTER (reason IS NULL) AS gold_dates,
    round(coalesce(sum(cost_usd_increment) FILTER (reason IS NULL), 0), 6) AS cost_usd
FROM ${judged_events} GROUP BY 1
