SELECT date_trunc('month', survey_date)::DATE AS survey_month, count(*) AS surveys, count(DISTINCT org_id) AS orgs,
    count(nps_score) AS scored_surveys, avg(nps_score) AS avg_nps, count(survey_comment) AS with_comment
FROM ${current_responses} GROUP BY 1
