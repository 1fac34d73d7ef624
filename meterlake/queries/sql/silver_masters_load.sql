SELECT 'dim_org' AS table_name,
    unnest(['rows', 'is_current', 'flag_nps_out_of_range', 'flag_plan_incoherent']) AS measure,
    unnest([count(*), count(*) FILTER (is_current), count(*) FILTER (flag_nps_out_of_range),
        count(*) FILTER (flag_plan_incoherent)]) AS row_count
FROM ${silver_org_history}
UNION ALL
SELECT 'dim_user', unnest(['rows', 'flag_login_inconsistent']),
    unnest([count(*), count(*) FILTER (flag_login_inconsistent)])
FROM ${silver_users}
UNION ALL
SELECT 'dim_resource', unnest(['rows', 'resource_has_pii']), unnest([count(*), count(*) FILTER (resource_has_pii)])
FROM ${silver_resources}
UNION ALL
SELECT 'fact_billing', unnest(['rows', 'flag_fx_suspicious', 'flag_credit_note', 'flag_credits_imputed']),
    unnest([count(*), count(*) FILTER (flag_fx_suspicious), count(*) FILTER (flag_credit_note),
        count(*) FILTER (flag_credits_imputed)])
FROM ${silver_billing}
