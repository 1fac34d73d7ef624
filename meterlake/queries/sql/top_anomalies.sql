SELECT row_number() OVER (ORDER BY max_abs_robust_z DESC, org_id, usage_date, service NULLS LAST)::INT AS row_no,
    * EXCLUDE (is_anomaly, method)
FROM ${cost_anomaly_mart} WHERE is_anomaly QUALIFY row_no <= 15
