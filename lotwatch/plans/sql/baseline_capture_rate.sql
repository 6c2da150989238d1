-- uses: land_ratio_scores
SELECT
    max(cut_off) AS threshold,
    count(*) FILTER (score >= cut_off) AS top_count,
    count(*) FILTER (score >= cut_off AND positive) AS captured_count,
    count(*) FILTER (positive) AS positive_count,
    coalesce(captured_count / nullif(positive_count, 0), 0) AS capture_rate
FROM (SELECT *, quantile_cont(score, 0.95) OVER () AS cut_off FROM land_ratio_scores)
