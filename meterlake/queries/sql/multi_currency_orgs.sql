SELECT count(*) AS billed_orgs, count(*) FILTER (currencies > 1) AS multi_currency_orgs
FROM (
    SELECT count(DISTINCT upper(trim(currency, ' '))) AS currencies
    FROM billing_monthly WHERE org_id IS NOT NULL GROUP BY org_id
)
