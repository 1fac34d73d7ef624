WITH events AS (SELECT *, ingest_ts < TIMESTAMPTZ '2025-08-01 00:00:00+00' AS is_history FROM ${valid_events}),
centred AS (
    SELECT *, median(cost_usd) OVER (PARTITION BY service, metric) AS baseline_median FROM events WHERE is_history
), baselines AS (
    SELECT service, metric, baseline_median, median(abs(cost_usd - baseline_median)) AS baseline_mad
    FROM centred GROUP BY 1, 2, 3
)
SELECT event_id, org_id, event_ts, e.service, e.metric, cost_usd, baseline_median, baseline_mad,
    0.6745 * (cost_usd - baseline_median) / baseline_mad AS robust_z
FROM events e
JOIN baselines b ON e.service IS NOT DISTINCT FROM b.service AND e.metric IS NOT DISTINCT FROM b.metric
WHERE NOT is_history AND baseline_mad > 0 AND abs(robust_z) > 3.5
