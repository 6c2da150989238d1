-- uses: active_parcels
SELECT
    pin14,
    count(*) AS violation_count_5yr,
    count(*) FILTER (violation_status = 'OPEN') AS open_violation_count,
    (open_violation_count > 0)::INT AS has_open_violation
FROM active_parcels a JOIN violations v ON lower(v.address) = lower(a.address)
WHERE year(violation_date) BETWEEN 2018 AND 2023
GROUP BY pin14
