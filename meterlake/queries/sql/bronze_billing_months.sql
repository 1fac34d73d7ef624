WITH admitted AS (
    SELECT invoice_id, org_id, billing_month, subtotal, credits, taxes, currency,
        CASE WHEN isfinite(exchange_rate_to_usd) THEN exchange_rate_to_usd END AS exchange_rate_to_usd, ingest_date
    FROM billing_monthly WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingest_date, invoice_id ORDER BY source_file, line_no) = 1
)
SELECT * FROM admitted QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY billing_month)
