-- When each sensor had been silent for half an hour, within the festival period.
WITH t AS (SELECT DISTINCT sensor_id, ts FROM sightings WHERE sensor_id IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200),
g AS (SELECT sensor_id, ts, lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS later FROM t)
SELECT sensor_id, ts AS last_ts, ts + 1800 AS alarm_ts
FROM g WHERE (later IS NULL OR later > ts + 1800) AND ts + 1800 <= 1435399200
