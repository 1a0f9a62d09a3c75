-- Devices and rows per sensor, hour and day, with every subtotal.
WITH s AS (
    SELECT sensor_id, device, ((ts - 1435140000) // 86400)::INTEGER AS day, ts - ts % 3600 AS hour_start
    FROM sightings WHERE sensor_id IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
)
SELECT 'sensor_hour' AS level, sensor_id, NULL::INTEGER AS day, hour_start, count(DISTINCT device) AS n_devices, count(*) AS n_rows FROM s GROUP BY ALL
UNION ALL SELECT 'sensor_day', sensor_id, day, NULL, count(DISTINCT device), count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'sensor', sensor_id, NULL, NULL, count(DISTINCT device), count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'hour', NULL, NULL, hour_start, count(DISTINCT device), count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'day', NULL, day, NULL, count(DISTINCT device), count(*) FROM s GROUP BY ALL
UNION ALL SELECT 'total', NULL, NULL, NULL, count(DISTINCT device), count(*) FROM s
