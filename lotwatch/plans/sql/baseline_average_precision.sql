-- uses: land_ratio_scores, baseline_threshold_curve
SELECT
    avg("precision") FILTER (positive) AS average_precision,
    avg(positive::INT) AS base_rate,
    count(DISTINCT score) AS threshold_count
FROM land_ratio_scores JOIN baseline_threshold_curve ON threshold = score
