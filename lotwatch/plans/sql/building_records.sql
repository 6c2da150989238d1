-- The building characteristics with their numeric text read as numbers.
SELECT
    pin, year,
    numbers[1] AS char_yrblt, numbers[2] AS char_bldg_sf, numbers[3] AS char_land_sf,
    char_ext_wall,
    (list_count(texts) - list_count(numbers))::INT AS unreadable_count
FROM (
    SELECT
        pin, year, char_ext_wall,
        [char_yrblt, char_bldg_sf, char_land_sf] AS texts,
        [
            CASE WHEN regexp_full_match(t, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(try_cast(t AS DOUBLE)) THEN try_cast(t AS DOUBLE) END
            FOR t IN texts
        ] AS numbers
    FROM building_characteristics
)
