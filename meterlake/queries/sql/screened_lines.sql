-- The JSON records as the raw computation reads them, with their verdicts.
WITH fields AS (
    SELECT ingest_ts, source_file, line_no, is_object, texts[list_position(keys, 'event_id')] AS event_id,
        texts[list_position(keys, 'org_id')] AS org_id, texts[list_position(keys, 'timestamp')] AS sent_time,
        texts[list_position(keys, 'service')] AS service, texts[list_position(keys, 'metric')] AS metric,
        list_transform(
            list_transform(['cost_usd_increment', 'value', 'genai_tokens', 'carbon_kg'], lambda name: try_cast(
                regexp_extract(texts[list_position(keys, name)], '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
                AS DOUBLE)),
            lambda number: CASE WHEN isfinite(number) THEN number END) AS numbers
    FROM ${json_members}
), faults AS (
    SELECT *, numbers[1] AS cost, numbers[2] AS amount, numbers[3] AS tokens, numbers[4] AS carbon,
        CASE WHEN NOT is_object THEN 'invalid_json'
            WHEN '' IN (coalesce(event_id, ''), coalesce(org_id, ''), coalesce(sent_time, '')) THEN 'missing_key'
            WHEN cost IS NULL OR cost < -0.01 THEN 'invalid_cost' END AS fault
    FROM fields
)
SELECT *, coalesce(fault, if(
    row_number() OVER (PARTITION BY fault, event_id ORDER BY sent_time, ingest_ts, source_file, line_no) = 1,
    'accepted', 'duplicate')) AS verdict
FROM faults
