-- uses: land_ratio_scores
SELECT
    count(*) FILTER (positive) AS positive_count,
    count(*) FILTER (NOT positive) AS negative_count,
    (avg(mid_rank) FILTER (positive) - (positive_count + 1) / 2) / nullif(negative_count, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2 AS mid_rank
    FROM land_ratio_scores
)
