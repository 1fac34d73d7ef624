SELECT org_id, as_of_date, service, round(sum(daily_cost_usd), 4) AS cost_14d_usd, sum(requests) AS requests_14d,
    as_of_date - 13 AS window_start
FROM (SELECT *, max(usage_date) OVER () AS as_of_date FROM ${daily_usage})
WHERE usage_date >= as_of_date - 13 GROUP BY 1, 2, 3
