WITH priced AS (
    SELECT * REPLACE (upper(trim(currency, ' ')) AS currency, coalesce(credits, 0)::DECIMAL(12, 2) AS credits),
        credits IS NULL AS flag_credits_imputed,
        (subtotal - coalesce(credits, 0) + taxes)::DECIMAL(14, 2) AS total_local,
        try_cast(exchange_rate_to_usd::VARCHAR AS DECIMAL(24, 10)) AS rate
    FROM ${bronze_billing_months}
)
SELECT invoice_id, org_id, billing_month, currency, exchange_rate_to_usd, subtotal, credits, taxes, total_local,
    try_cast(round(subtotal * rate, 2) AS DECIMAL(18, 2)) AS subtotal_usd,
    try_cast(round(credits * rate, 2) AS DECIMAL(18, 2)) AS credits_usd,
    try_cast(round(taxes * rate, 2) AS DECIMAL(18, 2)) AS taxes_usd,
    try_cast(round(total_local * rate, 2) AS DECIMAL(18, 2)) AS total_usd,
    flag_credits_imputed, subtotal < 0 AS flag_credit_note,
    currency = 'USD' AND exchange_rate_to_usd NOT BETWEEN 0.99 AND 1.01 AS flag_fx_suspicious
FROM priced
