SELECT schema_version, count(*) AS events, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
    count(carbon_kg) AS with_carbon, count(genai_tokens) AS with_tokens
FROM ${timed_events} GROUP BY 1
