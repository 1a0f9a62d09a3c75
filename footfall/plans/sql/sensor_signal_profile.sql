-- Count, minimum, maximum and mean of non-NaN in-period signals per sensor.
SELECT sensor_id::INTEGER AS sensor_id, count(*)::BIGINT AS n_readings, min(rssi) AS min_rssi, max(rssi) AS max_rssi, avg(rssi) AS avg_rssi
FROM sightings WHERE sensor_id IS NOT NULL AND rssi IS NOT NULL AND NOT isnan(rssi) AND ts BETWEEN 1435140000 AND 1435399200 GROUP BY 1
