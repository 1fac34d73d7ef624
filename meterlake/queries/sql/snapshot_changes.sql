WITH admitted AS (
    SELECT *, dense_rank() OVER (PARTITION BY table_name ORDER BY ingest_date) AS turn
    FROM ${snapshot_rows} WHERE list_count(key) = len(key)
    QUALIFY row_number() OVER (PARTITION BY table_name, ingest_date, key ORDER BY source_file, line_no) = 1
)
SELECT table_name, max(new.ingest_date) AS ingest_date, count(new.content) AS keys,
    count(*) - count(old.content) AS added, count(*) FILTER (new.content != old.content) AS changed,
    count(*) - count(new.content) AS removed
FROM admitted new FULL JOIN (SELECT * REPLACE (turn + 1 AS turn) FROM admitted) old USING (table_name, turn, key)
GROUP BY table_name, turn HAVING keys > 0
