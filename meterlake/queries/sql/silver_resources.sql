SELECT resource_id, org_id, lower(trim(service, ' ')) AS service, lower(trim(cloud_region, ' ')) AS cloud_region,
    created_at, resource_state,
    CASE WHEN json_valid(tags_json) THEN json_extract_string(tags_json, '$[*]') ELSE [] END AS tags,
    coalesce(list_contains(tags, 'pii:true'), false) AS resource_has_pii
FROM cloud_resources WHERE resource_id IS NOT NULL
QUALIFY ingest_date = max(ingest_date) OVER ()
    AND row_number() OVER (PARTITION BY ingest_date, resource_id ORDER BY source_file, line_no) = 1
