-- First and last in-period sighting, rows, distinct times and sensors per device.
SELECT device, min(ts)::BIGINT AS first_ts, max(ts)::BIGINT AS last_ts, count(*)::BIGINT AS n_rows,
       count(DISTINCT ts)::BIGINT AS n_distinct_ts, count(DISTINCT sensor_id)::BIGINT AS n_sensors
FROM sightings WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200 GROUP BY device
