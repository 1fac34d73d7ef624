SELECT ticket_id, org_id, lower(trim(category, ' ')) AS category, lower(trim(severity, ' ')) AS severity, created_at,
    resolved_at, CASE WHEN t.csat BETWEEN 1 AND 5 THEN t.csat END AS csat, sla_breached,
    CASE WHEN isfinite(t.csat) THEN t.csat NOT BETWEEN 1 AND 5 END AS flag_csat_out_of_range
FROM support_tickets t WHERE ticket_id IS NOT NULL
QUALIFY ingest_date = max(ingest_date) OVER ()
    AND row_number() OVER (PARTITION BY ingest_date, ticket_id ORDER BY source_file, line_no) = 1
