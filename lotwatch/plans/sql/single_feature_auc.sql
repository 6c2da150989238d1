-- uses: feature_values
SELECT
    feature,
    count(value) FILTER (label = 1) AS positive_count,
    count(value) FILTER (label = 0) AS negative_count,
    (avg(mid_rank) FILTER (label = 1 AND value IS NOT NULL) - (positive_count + 1) / 2)
        / nullif(negative_count, 0) AS roc_auc
FROM (
    SELECT
        *,
        rank() OVER (PARTITION BY feature ORDER BY value NULLS LAST)
            + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM feature_values
)
GROUP BY feature
