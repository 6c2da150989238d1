-- uses: land_ratio_scores, parcel_community_area
SELECT
    area AS community_area,
    count(*) AS parcel_count,
    count(*) FILTER (positive) AS positive_count,
    count(*) FILTER (score >= 0.15 AND positive) AS tp,
    count(*) FILTER (score >= 0.15 AND NOT positive) AS fp,
    (avg(mid_rank) FILTER (positive) - (positive_count + 1) / 2)
        / nullif(parcel_count - positive_count, 0) AS roc_auc
FROM (
    SELECT
        score, positive,
        coalesce(community_area, 'UNKNOWN') AS area,
        rank() OVER (PARTITION BY area ORDER BY score)
            + (count(*) OVER (PARTITION BY area, score) - 1) / 2 AS mid_rank
    FROM land_ratio_scores LEFT JOIN parcel_community_area USING (pin14)
)
GROUP BY area
