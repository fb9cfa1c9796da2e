-- The location catalog as stored.
SELECT name, display_name, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude FROM locations
