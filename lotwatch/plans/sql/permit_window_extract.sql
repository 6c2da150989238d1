SELECT
    window_name, issue_year,
    count(*) AS row_count,
    count(DISTINCT permit_) AS permit_count,
    min(issue_date) AS first_date,
    max(issue_date) AS last_date
FROM (
    SELECT
        permit_, issue_date,
        year(issue_date)::INT AS issue_year,
        _permit_type = 'PERMIT - WRECKING/DEMOLITION' AS demolition,
        _permit_type = 'PERMIT - NEW CONSTRUCTION' AS construction,
        unnest([
            CASE WHEN demolition AND issue_year BETWEEN 2024 AND 2026 THEN 'outcome' END,
            CASE WHEN demolition AND issue_year IN (2022, 2023) THEN 'nearby_demolition' END,
            CASE WHEN construction AND issue_year IN (2022, 2023) THEN 'nearby_construction' END,
            CASE WHEN NOT demolition AND issue_year <= 2023 THEN 'renovation' END
        ]) AS window_name
    FROM permits
)
WHERE window_name IS NOT NULL
GROUP BY window_name, issue_year
