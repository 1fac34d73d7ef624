-- Raw events with their time, their amount as a number, and failed readings as null.
WITH spelled AS (
    SELECT *, regexp_extract(
        trim(event_time, ' '),
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?)(?:Z|([+-])(\d\d):(\d\d))?)?$',
        ['day', 'clock', 'sign', 'hh', 'mm']) AS t
    FROM usage_events
)
SELECT * EXCLUDE (t, cost_usd_increment, carbon_kg, genai_tokens),
    CASE WHEN isfinite(cost_usd_increment) THEN cost_usd_increment END AS cost_usd_increment,
    CASE WHEN isfinite(carbon_kg) THEN carbon_kg END AS carbon_kg,
    CASE WHEN isfinite(genai_tokens) THEN genai_tokens END AS genai_tokens,
    CASE WHEN t.day >= '0001' THEN
        try_cast(trim(t.day || ' ' || left(coalesce(t.clock, ''), 15)) AS TIMESTAMP)
        - to_minutes(coalesce(try_cast(t.sign || t.hh AS INT) * 60 + try_cast(t.sign || t.mm AS INT), 0))
    END AS event_ts,
    event_ts::DATE AS event_date,
    CASE WHEN regexp_full_match(value_raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast(value_raw AS DOUBLE)) THEN try_cast(value_raw AS DOUBLE) END AS usage_value
FROM spelled
