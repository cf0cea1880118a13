WITH scores AS MATERIALIZED (
    SELECT row_no, service_category, name, score
    FROM (SELECT row_number() OVER () AS row_no, * FROM ${cleaned_surveys})
    UNPIVOT INCLUDE NULLS (score FOR name IN (COLUMNS('_score$')))
)
SELECT a.service_category, a.name AS score_a, b.name AS score_b,
       count(a.score + b.score) AS pairs,
       CASE WHEN pairs >= 3
             AND count(DISTINCT a.score) FILTER (b.score IS NOT NULL) > 1
             AND count(DISTINCT b.score) FILTER (a.score IS NOT NULL) > 1
            THEN corr(a.score, b.score) END AS correlation
FROM scores AS a
JOIN scores AS b ON a.row_no = b.row_no AND a.name < b.name
GROUP BY a.service_category, a.name, b.name
