SELECT row_number() OVER (ORDER BY daily_cost_usd DESC, org_id, usage_date, service NULLS LAST)::INT AS row_no,
    * EXCLUDE (max_schema_version)
FROM ${daily_usage} QUALIFY row_no <= 20
