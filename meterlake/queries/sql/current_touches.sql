SELECT * FROM marketing_touches WHERE touch_id IS NOT NULL
QUALIFY ingest_date = max(ingest_date) OVER ()
    AND row_number() OVER (PARTITION BY ingest_date, touch_id ORDER BY source_file, line_no) = 1
