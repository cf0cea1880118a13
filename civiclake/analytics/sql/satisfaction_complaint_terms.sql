WITH uses AS (
    SELECT service_category, overall_satisfaction_score <= 4 AS low,
           unnest(list_distinct(regexp_extract_all(lower(additional_comments), '\pL+'))) AS term
    FROM ${cleaned_surveys}
    WHERE service_category IS NOT NULL AND overall_satisfaction_score IS NOT NULL
), counted AS (
    SELECT service_category, term, count(*) AS surveys, count(*) FILTER (low) AS low_surveys,
           low_surveys / surveys AS low_share
    FROM uses
    WHERE length(term) >= 4
    GROUP BY service_category, term
    HAVING low_surveys >= 3
)
SELECT service_category,
       (row_number() OVER (PARTITION BY service_category
                           ORDER BY low_share DESC, low_surveys DESC, term))::INT AS place,
       term, surveys, low_surveys, low_share
FROM counted
QUALIFY place <= 10
