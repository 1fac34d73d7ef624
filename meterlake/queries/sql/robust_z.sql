SELECT event_id, service, metric, cost_usd, group_median, group_mad, robust_z, is_outlier FROM ${scored_events}
