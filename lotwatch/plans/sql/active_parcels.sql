-- The city's parcels that are not retired.
SELECT * FROM parcels WHERE city = 'TARNWICK' AND deleted_at IS NULL
