-- Gaps of more than 1800 s between consecutive distinct times of a sensor.
WITH t AS (SELECT DISTINCT sensor_id, ts FROM sightings WHERE sensor_id IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200),
g AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS gap_start, ts AS gap_end FROM t)
SELECT sensor_id::INTEGER AS sensor_id, gap_start::BIGINT AS gap_start, gap_end::BIGINT AS gap_end, (gap_end - gap_start)::BIGINT AS gap_s
FROM g WHERE gap_end - gap_start > 1800
