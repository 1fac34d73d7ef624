SELECT CASE WHEN reason LIKE '%event_id' THEN 'Q01' WHEN reason = 'invalid_time' THEN 'Q00'
        WHEN reason LIKE '%cost%' THEN 'Q02' ELSE 'Q05' END AS rule_id,
    reason, rule_id = 'Q02' AS flag_cost_anomaly, event_id, event_time, event_date, org_id, resource_id,
    cost_usd_increment, source_file, line_no
FROM ${judged_events} WHERE reason IS NOT NULL
