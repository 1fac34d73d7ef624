WITH distances AS (
    SELECT service, metric,
        abs(cost_usd_increment - median(cost_usd_increment) OVER (PARTITION BY service, metric)) AS distance
    FROM usage_events WHERE isfinite(cost_usd_increment)
)
SELECT count(*) AS scored_rows, count(*) FILTER (mad > 0 AND 0.6745 * distance / mad > 3.5) AS outlier_rows
FROM (SELECT *, median(distance) OVER (PARTITION BY service, metric) AS mad FROM distances)
