-- uses: land_ratio_scores, parcel_community_area
SELECT
    pin14,
    row_number() OVER (ORDER BY score DESC, pin14)::INT AS risk_rank,
    score, address, property_class, community_area, land_val, building_val
FROM land_ratio_scores LEFT JOIN parcel_community_area USING (pin14)
WHERE NOT positive
QUALIFY risk_rank <= 500
