WITH RECURSIVE sites AS (
    SELECT DISTINCT permit_, geom_3435.x AS x, geom_3435.y AS y
    FROM permits
    WHERE year(issue_date) BETWEEN 2024 AND 2026 AND _permit_type = 'PERMIT - WRECKING/DEMOLITION'
      AND permit_ IS NOT NULL AND isfinite(geom_3435.x + geom_3435.y)
),
neighbours AS (
    SELECT DISTINCT a.permit_ AS one, b.permit_ AS other
    FROM sites a JOIN sites b ON b.x BETWEEN a.x - 500 AND a.x + 500
    WHERE (a.x - b.x) ** 2 + (a.y - b.y) ** 2 <= 500 ** 2
),
reached AS (
    SELECT one AS permit_, one AS origin FROM neighbours GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN neighbours ON one = permit_
)
SELECT permit_, min(origin) AS hotspot_id, count(*) OVER (PARTITION BY min(origin)) AS hotspot_size
FROM reached
GROUP BY permit_
