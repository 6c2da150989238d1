-- uses: listed_permits
WITH RECURSIVE mentions AS (SELECT DISTINCT pins_jsonb, pin14 FROM listed_permits),
named_together AS (
    SELECT DISTINCT a.pin14 AS one, b.pin14 AS other FROM mentions a JOIN mentions b USING (pins_jsonb)
),
reached AS (
    SELECT one AS pin14, one AS origin FROM named_together GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN named_together ON one = pin14
)
SELECT pin14, min(origin) AS site_id, count(*) OVER (PARTITION BY min(origin)) AS site_size
FROM reached
GROUP BY pin14
