-- Distinct devices and rows per sensor and festival day.
SELECT sensor_id::INTEGER AS sensor_id, ((ts - 1435140000) // 86400)::INTEGER AS day, count(DISTINCT device)::BIGINT AS n_devices, count(*)::BIGINT AS n_rows
FROM sightings WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200 GROUP BY 1, 2
