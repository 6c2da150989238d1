-- uses: feature_values
SELECT
    feature,
    count(value) AS present_count,
    count(*) - count(value) AS missing_count,
    coalesce(median(value), 0) AS fill_value,
    (coalesce(sum(value), 0) + missing_count * fill_value) / count(*) AS filled_mean
FROM feature_values
GROUP BY feature
