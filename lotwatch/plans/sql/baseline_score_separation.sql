-- uses: land_ratio_scores
SELECT
    median(score) FILTER (positive) AS median_positive,
    median(score) FILTER (NOT positive) AS median_negative,
    median_positive / if(median_negative < 1e-9, 1e-9, median_negative) AS separation_ratio
FROM land_ratio_scores
