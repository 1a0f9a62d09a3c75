-- One row per device and second with its rows and distinct sensors.
SELECT device, ts, count(*)::BIGINT AS n_rows, count(DISTINCT sensor_id)::BIGINT AS n_sensors
FROM sightings
WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
GROUP BY ALL
