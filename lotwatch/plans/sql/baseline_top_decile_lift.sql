-- uses: land_ratio_scores
SELECT
    max(cut_off) AS threshold,
    count(*) FILTER (score >= cut_off) AS top_count,
    avg(positive::INT) FILTER (score >= cut_off) AS top_rate,
    avg(positive::INT) AS base_rate,
    coalesce(top_rate / nullif(base_rate, 0), 0) AS top_decile_lift
FROM (SELECT *, quantile_cont(score, 0.9) OVER () AS cut_off FROM land_ratio_scores)
