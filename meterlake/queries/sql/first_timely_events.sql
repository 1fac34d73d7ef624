-- Bronze, when each id's first record that is not late is stored.
SELECT * FROM ${lagged_line_events} WHERE is_keyed AND days_behind < 62
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingest_ts, source_file, line_no) = 1
