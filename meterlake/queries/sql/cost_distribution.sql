SELECT count(*) AS cost_count, avg(cost) AS mean_cost, stddev_samp(cost) AS stddev_cost, min(cost) AS min_cost,
    quantile_cont(cost, 0.5) AS p50, quantile_cont(cost, 0.9) AS p90, quantile_cont(cost, 0.99) AS p99,
    quantile_cont(cost, 0.999) AS p999, max(cost) AS max_cost
FROM (SELECT cost_usd_increment AS cost FROM usage_events WHERE isfinite(cost_usd_increment))
