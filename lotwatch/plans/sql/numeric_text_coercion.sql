-- uses: building_records
SELECT * EXCLUDE (char_ext_wall) FROM building_records
