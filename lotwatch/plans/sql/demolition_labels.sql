-- uses: demolition_links
SELECT pin14, 1 AS demolished_within_3yr FROM demolition_links GROUP BY pin14
