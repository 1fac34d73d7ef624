SELECT *, round(100 * anomalous_events / nullif(events, 0), 3) AS anomalous_event_pct,
    round(100 * anomalous_cost_usd / nullif(total_cost_usd, 0), 2) AS anomalous_cost_pct
FROM (
    SELECT count(*) AS mart_rows, count(*) FILTER (is_anomaly) AS anomalous_rows,
        count(DISTINCT org_id) FILTER (is_anomaly) AS affected_orgs, coalesce(sum(events), 0)::BIGINT AS events,
        coalesce(sum(anomalous_events), 0)::BIGINT AS anomalous_events,
        round(coalesce(sum(daily_cost_usd), 0), 6) AS total_cost_usd,
        round(coalesce(sum(anomalous_cost_usd), 0), 6) AS anomalous_cost_usd
    FROM ${cost_anomaly_mart}
)
