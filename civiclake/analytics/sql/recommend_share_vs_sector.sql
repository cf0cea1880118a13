WITH entities AS (
    SELECT entity_id, year, sector, count(*) AS n, count(*) FILTER (would_recommend_flag) AS yes
    FROM ${fact_beneficiary_satisfaction}
    WHERE year NOTNULL AND sector NOTNULL AND would_recommend_flag NOTNULL
    GROUP BY ALL
), shares AS (
    SELECT *, yes / n AS p, 1.96::DOUBLE AS z,
        (sum(yes) OVER peers - yes) / nullif(sum(n) OVER peers - n, 0) AS peer_share
    FROM entities WINDOW peers AS (PARTITION BY sector, year)
), intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
        z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM shares
)
SELECT entity_id, year, sector, n AS answers, p AS recommend_share,
    IF(yes = 0, 0, centre - margin) AS share_low,
    IF(yes = n, 1, centre + margin) AS share_high,
    peer_share,
    CASE WHEN peer_share BETWEEN share_low AND share_high THEN 'alike'
        WHEN p > peer_share THEN 'above' WHEN p < peer_share THEN 'below' END AS verdict
FROM intervals
