-- Rows and distinct non-null devices per sensor and 10-minute bucket.
SELECT sensor_id::INTEGER AS sensor_id, (ts - ts % 600)::BIGINT AS bucket_start, count(*)::BIGINT AS n_rows, count(DISTINCT device)::BIGINT AS n_devices
FROM sightings WHERE sensor_id IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200 GROUP BY 1, 2
