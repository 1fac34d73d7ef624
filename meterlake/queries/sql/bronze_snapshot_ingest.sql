SELECT source_name, ingest_date, source_file, line_no, natural_key, rule_id,
    CASE rule_id WHEN 'B00' THEN 'malformed' WHEN 'B01' THEN 'null_key' WHEN 'B02' THEN 'duplicate_key' END AS reason,
    CASE WHEN rule_id IS NULL
        THEN sha256(array_to_string(list_transform(v, lambda field: coalesce(field, '∅')), '||')) END AS record_hash
FROM ${csv_typed_records}
