-- Each permit row with the shapes around its point.
-- uses: placements
SELECT * FROM permits JOIN placements ON px = geom_3435.x AND py = geom_3435.y
