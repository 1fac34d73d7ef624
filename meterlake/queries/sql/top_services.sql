SELECT org_id,
    row_number() OVER (PARTITION BY org_id ORDER BY cost_14d_usd DESC, service NULLS LAST)::INT AS cost_rank,
    service, cost_14d_usd, requests_14d, window_start, as_of_date
FROM ${trailing_cost} QUALIFY cost_rank <= 5
