-- uses: baseline_top_parcels
SELECT
    pin14, community_area,
    dense_rank() OVER (ORDER BY area_count DESC, community_area)::INT AS area_rank,
    area_count,
    row_number() OVER (PARTITION BY community_area ORDER BY risk_rank)::INT AS rank_in_area,
    risk_rank, address, score
FROM (
    SELECT *, count(*) OVER (PARTITION BY community_area) AS area_count
    FROM baseline_top_parcels
    WHERE community_area IS NOT NULL
)
QUALIFY area_rank <= 3 AND rank_in_area <= 5
