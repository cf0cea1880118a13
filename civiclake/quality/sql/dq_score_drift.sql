WITH scored AS (
    SELECT response_channel, year, yyyymm, floor(overall_satisfaction_score) AS score,
           unnest(range(11)) AS bin
    FROM ${cleaned_surveys}
    WHERE overall_satisfaction_score IS NOT NULL
), months AS (
    SELECT response_channel, yyyymm, bin, count(*) AS surveys,
           (count(*) FILTER (score = bin) + 0.5) / (count(*) + 5.5) AS p
    FROM scored WHERE year >= 2024 GROUP BY response_channel, yyyymm, bin
), baselines AS (
    SELECT response_channel, bin, count(*) AS baseline_surveys,
           (count(*) FILTER (score = bin) + 0.5) / (count(*) + 5.5) AS q
    FROM scored WHERE year = 2023 GROUP BY response_channel, bin
)
SELECT response_channel, yyyymm, surveys, baseline_surveys, sum((p - q) * ln(p / q)) AS drift
FROM months
JOIN baselines USING (response_channel, bin)
GROUP BY ALL
