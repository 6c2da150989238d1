-- uses: claiming_permits
SELECT
    permit_,
    count(*) AS row_count,
    min(issue_date) AS first_issue_date,
    bool_or(coalesce(isfinite(geom_3435.x + geom_3435.y), false)) AS has_point
FROM permits ANTI JOIN claiming_permits USING (permit_)
WHERE permit_ IS NOT NULL
GROUP BY permit_
