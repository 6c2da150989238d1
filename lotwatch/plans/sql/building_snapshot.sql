-- uses: building_records
SELECT
    pin AS pin14, year AS record_year, char_yrblt, char_bldg_sf, char_land_sf, char_ext_wall,
    CASE WHEN char_yrblt > 0 THEN 2023 - char_yrblt END AS building_age
FROM building_records
WHERE pin IS NOT NULL AND year <= 2023
QUALIFY row_number() OVER (
    PARTITION BY pin
    ORDER BY year DESC, char_yrblt DESC NULLS LAST, char_bldg_sf DESC NULLS LAST,
        char_land_sf DESC NULLS LAST, char_ext_wall DESC NULLS LAST
) = 1
