-- Score (sum of 100 + rssi) per bucket, device and sensor.
SELECT (ts - ts % 600)::BIGINT AS bucket_start, device, sensor_id::INTEGER AS sensor_id,
       sum(100 + rssi) AS score, count(*)::BIGINT AS n_readings
FROM sightings
WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND device IS NOT NULL AND rssi IS NOT NULL
  AND ts BETWEEN 1435140000 AND 1435399200
GROUP BY ALL
