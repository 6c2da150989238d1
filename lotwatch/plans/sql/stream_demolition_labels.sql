-- uses: demolition_links
SELECT pin14, min(issue_date) AS first_demolition_date, count(DISTINCT permit_) AS permit_count
FROM demolition_links
GROUP BY pin14
