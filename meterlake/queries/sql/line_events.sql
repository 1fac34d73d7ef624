-- The JSON records as raw events.
WITH members AS (
    SELECT *, list_transform(['cost_usd_increment', 'carbon_kg', 'genai_tokens', 'schema_version'], lambda name: {
        'text': texts[list_position(keys, name)],
        'number': CASE WHEN kinds[list_position(keys, name)] IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN texts[list_position(keys, name)] END}) AS numeric
    FROM ${json_members}
), usage_events AS (
    SELECT texts[list_position(keys, 'event_id')] AS event_id, texts[list_position(keys, 'timestamp')] AS event_time,
        texts[list_position(keys, 'org_id')] AS org_id, texts[list_position(keys, 'resource_id')] AS resource_id,
        texts[list_position(keys, 'service')] AS service, texts[list_position(keys, 'region')] AS cloud_region,
        texts[list_position(keys, 'metric')] AS metric, texts[list_position(keys, 'value')] AS value_raw,
        texts[list_position(keys, 'unit')] AS unit, numeric[1].number::DOUBLE AS cost_usd_increment,
        numeric[2].number::DOUBLE AS carbon_kg, numeric[3].number::DOUBLE AS genai_tokens,
        try_cast(regexp_extract(numeric[4].number, '^-?\d+$') AS INT) AS schema_version,
        NOT is_object OR (numeric[4].text IS NOT NULL AND schema_version IS NULL)
            OR len(list_filter(numeric, lambda field: field.text IS NOT NULL AND field.number IS NULL)) > 0
            AS is_corrupt,
        line_text, ingest_ts, source_file, line_no
    FROM members
)
SELECT *, event_id IS NOT NULL AND event_ts IS NOT NULL AS is_keyed FROM ${timed_events}
