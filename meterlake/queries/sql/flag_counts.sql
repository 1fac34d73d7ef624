SELECT schema_version, count(*) AS events, count(*) FILTER (flag_unit_derived) AS unit_derived,
    count(*) FILTER (flag_value_unparseable) AS value_unparseable, count(*) - count(usage_value) AS value_null,
    count(carbon_kg) AS with_carbon, count(genai_tokens) AS with_tokens
FROM ${valid_events} GROUP BY 1
