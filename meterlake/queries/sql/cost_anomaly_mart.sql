SELECT org_id, event_date AS usage_date, service, round(sum(cost_usd), 6) AS daily_cost_usd, count(*) AS events,
    count(*) FILTER (is_outlier) AS anomalous_events, round(sum(if(is_outlier, cost_usd, 0)), 6) AS anomalous_cost_usd,
    -- Through text, because DuckDB's round scales a double first, which lifts 0.47214999999999996 to a half.
    max(abs(robust_z))::VARCHAR::DECIMAL(18, 4)::DOUBLE AS max_abs_robust_z, bool_or(is_outlier) AS is_anomaly,
    'robust_z_mad|service+metric|3.5' AS method
FROM ${scored_events} GROUP BY 1, 2, 3
