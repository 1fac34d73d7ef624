SELECT column_name, column_value, count(*) AS row_count
FROM (
    SELECT unnest(['service', 'cloud_region', 'metric', 'schema_version']) AS column_name,
        unnest([service, cloud_region, metric, schema_version::VARCHAR]) AS column_value
    FROM usage_events
)
WHERE column_value IS NOT NULL GROUP BY 1, 2
