-- uses: addressed_permits, listed_permits, placed_permits, claiming_permits
WITH claimed AS (
    FROM claiming_permits
    WHERE year(issue_date) <= 2023 AND _permit_type <> 'PERMIT - WRECKING/DEMOLITION'
),
charges AS (
    SELECT pin14, permit_, issue_date, if(isnan(_estimated_cost), NULL, _estimated_cost) AS cost
    FROM (
        FROM addressed_permits
        UNION ALL BY NAME FROM listed_permits
        UNION ALL BY NAME SELECT *, name AS pin14 FROM placed_permits ANTI JOIN claimed USING (permit_)
        WHERE layer = 'roll' AND distance <= 10
    )
    WHERE year(issue_date) <= 2023 AND _permit_type <> 'PERMIT - WRECKING/DEMOLITION'
    GROUP BY ALL
)
SELECT
    pin14,
    max(issue_date) AS last_renovation_date,
    round((DATE '2023-12-31' - last_renovation_date) / 365.25::DOUBLE, 1) AS years_since_renovation,
    coalesce(sum(cost::DECIMAL(38, 6)) FILTER (year(issue_date) >= 2018), 0)::VARCHAR::DOUBLE
        AS renovation_investment
FROM charges
GROUP BY pin14
