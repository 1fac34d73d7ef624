SELECT service, count(*) AS anomalous_rows FROM ${cost_anomaly_mart} WHERE is_anomaly GROUP BY 1
