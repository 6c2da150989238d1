-- uses: land_ratio_scores
SELECT
    row_number() OVER highest_first AS threshold_rank,
    score AS threshold,
    (sum(positives) OVER highest_first)::BIGINT AS tp,
    (sum(negatives) OVER highest_first)::BIGINT AS fp,
    tp / (tp + fp) AS "precision",
    tp / nullif(sum(positives) OVER (), 0) AS recall,
    fp / nullif(sum(negatives) OVER (), 0) AS false_positive_rate
FROM (
    SELECT score, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives
    FROM land_ratio_scores
    GROUP BY score
)
WINDOW highest_first AS (ORDER BY score DESC)
