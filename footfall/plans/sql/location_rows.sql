-- Location rows with usability and the sensor id each row joins to.
SELECT location_id, latitude, longitude,
       coalesce(latitude <> '' AND longitude <> '', false) AS usable,
       CASE WHEN regexp_full_match(location_id, '0|[1-9][0-9]*') THEN TRY_CAST(location_id AS INTEGER) END AS sensor_id
FROM sensor_locations
