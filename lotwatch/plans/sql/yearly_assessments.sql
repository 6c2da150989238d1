-- One assessment per PIN and year, each value from its most final stage.
SELECT
    pin AS pin14,
    year AS assessment_year,
    list_filter([board_land, certified_land, mailed_land], lambda v: NOT isnan(v))[1] AS land_val,
    list_filter([board_tot, certified_tot, mailed_tot], lambda v: NOT isnan(v))[1] AS total_val
FROM assessed_values
WHERE pin IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY pin, year ORDER BY total_val DESC NULLS LAST, land_val DESC NULLS LAST
) = 1
