-- uses: assessment_snapshot, yearly_assessments
SELECT
    s.pin14, s.land_val, s.building_val,
    b.land_val AS land_val_2018,
    b.total_val - b.land_val AS building_val_2018,
    CASE WHEN land_val_2018 > 0 THEN (s.land_val - land_val_2018) / land_val_2018 END
        AS land_val_change_pct,
    CASE WHEN building_val_2018 > 0 THEN (s.building_val - building_val_2018) / building_val_2018 END
        AS building_val_change_pct
FROM assessment_snapshot s
LEFT JOIN yearly_assessments b ON b.pin14 = s.pin14 AND b.assessment_year = 2018
