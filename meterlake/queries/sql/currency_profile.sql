SELECT currency, count(*) AS invoice_rows,
    min(exchange_rate_to_usd) FILTER (isfinite(exchange_rate_to_usd)) AS min_rate,
    max(exchange_rate_to_usd) FILTER (isfinite(exchange_rate_to_usd)) AS max_rate,
    count(*) - count(credits) AS null_credits, count(*) FILTER (subtotal < 0) AS negative_subtotals
FROM billing_monthly GROUP BY 1
