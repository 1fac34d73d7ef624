SELECT org_id, billing_month, count(*) AS invoices, count(*) FILTER (flag_credit_note) AS credit_notes,
    count(*) FILTER (flag_fx_suspicious) AS fx_suspicious, count(*) - count(total_usd) AS unpriced,
    coalesce(sum(subtotal_usd), 0)::DECIMAL(28, 2) AS subtotal_usd,
    coalesce(sum(credits_usd), 0)::DECIMAL(28, 2) AS credits_usd,
    coalesce(sum(taxes_usd), 0)::DECIMAL(28, 2) AS taxes_usd, coalesce(sum(total_usd), 0)::DECIMAL(28, 2) AS total_usd
FROM ${silver_billing} GROUP BY 1, 2
