SELECT lower(trim(campaign, ' ')) AS campaign, lower(trim(channel, ' ')) AS channel, count(*) AS touches,
    count(*) FILTER (clicked) AS clicked_touches, count(*) FILTER (converted) AS conversions,
    count(*) FILTER (converted AND NOT coalesce(clicked, false)) AS conversions_without_click,
    conversions / touches AS conversion_rate
FROM ${current_touches} GROUP BY 1, 2
