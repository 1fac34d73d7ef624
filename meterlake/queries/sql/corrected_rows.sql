SELECT event_id, schema_version, metric, value_raw, usage_value, unit, flag_unit_derived, flag_value_unparseable,
    carbon_kg, genai_tokens, org_name, plan_tier
FROM ${valid_events} WHERE flag_unit_derived OR usage_value IS NULL
