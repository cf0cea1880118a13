SELECT grouping(region, service_category, response_channel, year)::INT AS rolled_up,
       region, service_category, response_channel, year,
       count(*) AS surveys,
       count(DISTINCT beneficiary_id) AS beneficiaries,
       avg(overall_satisfaction_score) AS mean_satisfaction,
       avg(would_recommend_flag::INT) AS recommend_share
FROM ${fact_beneficiary_satisfaction}
GROUP BY CUBE (region, service_category, response_channel, year)
HAVING surveys > 0
