SELECT * EXCLUDE (ingest_ts, source_file) FROM ${valid_events}
