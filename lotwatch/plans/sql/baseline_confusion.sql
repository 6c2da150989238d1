-- uses: land_ratio_scores
SELECT
    count(*) FILTER (score < 0.15 AND NOT positive) AS tn,
    count(*) FILTER (score >= 0.15 AND NOT positive) AS fp,
    count(*) FILTER (score < 0.15 AND positive) AS fn,
    count(*) FILTER (score >= 0.15 AND positive) AS tp
FROM land_ratio_scores
