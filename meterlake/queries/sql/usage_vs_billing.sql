WITH metered AS (
    SELECT org_id, date_trunc('month', event_date)::DATE AS month_start, round(sum(cost_usd), 6) AS usage_cost_usd
    FROM ${valid_events} GROUP BY 1, 2
), invoiced AS (
    SELECT org_id, date_trunc('month', billing_month)::DATE AS month_start,
        coalesce(sum(subtotal_usd), 0)::DECIMAL(28, 2) AS billed_usd
    FROM ${silver_billing} WHERE org_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY 1, 2
)
SELECT *, round(coalesce(billed_usd::DOUBLE, 0) - coalesce(usage_cost_usd, 0), 6) AS difference_usd,
    CASE WHEN billed_usd IS NULL THEN 'usage_only' WHEN usage_cost_usd IS NULL THEN 'billing_only' ELSE 'both' END
        AS coverage
FROM metered FULL JOIN invoiced USING (org_id, month_start)
