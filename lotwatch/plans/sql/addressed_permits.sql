-- Each permit row once per active parcel at its address.
-- uses: active_parcels
SELECT permits.*, pin14
FROM permits JOIN active_parcels a ON lower(a.address) = lower(permits.address)
