-- uses: placed_permits
SELECT permit_, name AS pin14, min(distance) AS distance_ft
FROM placed_permits
WHERE layer = 'roll' AND distance <= 10 AND permit_ IS NOT NULL
GROUP BY permit_, name
