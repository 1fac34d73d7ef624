-- The Silver events with their robust z score.
WITH centred AS (SELECT *, median(cost_usd) OVER (PARTITION BY service, metric) AS group_median FROM ${valid_events})
SELECT *, median(abs(cost_usd - group_median)) OVER (PARTITION BY service, metric) AS group_mad,
    if(group_mad = 0, 0, 0.6745 * (cost_usd - group_median) / group_mad) AS robust_z,
    abs(robust_z) > 3.5 AS is_outlier
FROM centred
