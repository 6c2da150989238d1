-- uses: placed_permits
SELECT permit_, name AS pin14, bool_or(strictly_inside) AS strictly_inside
FROM placed_permits
WHERE layer = 'map' AND distance = 0 AND permit_ IS NOT NULL
GROUP BY permit_, name
