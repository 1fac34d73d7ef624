SELECT * REPLACE (CASE WHEN nps_score BETWEEN -100 AND 100 THEN nps_score END AS nps_score)
FROM nps_surveys WHERE org_id IS NOT NULL AND survey_date IS NOT NULL
QUALIFY ingest_date = max(ingest_date) OVER ()
    AND row_number() OVER (PARTITION BY ingest_date, org_id, survey_date ORDER BY source_file, line_no) = 1
