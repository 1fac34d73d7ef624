SELECT org_id, event_date AS usage_date, count(*) AS events, count(genai_tokens) AS events_with_tokens,
    trunc(coalesce(sum(genai_tokens), 0))::BIGINT AS genai_tokens, round(sum(cost_usd), 6) AS cost_usd
FROM ${valid_events} WHERE service = 'genai' GROUP BY 1, 2
