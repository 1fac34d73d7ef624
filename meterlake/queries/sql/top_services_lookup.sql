SELECT * FROM ${top_services}
WHERE org_id = (SELECT org_id FROM ${trailing_cost} GROUP BY 1 ORDER BY round(sum(cost_14d_usd), 4) DESC, 1 LIMIT 1)
