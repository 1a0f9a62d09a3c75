-- Silences of two sensors that share time, given once with the time they share.
WITH t AS (SELECT DISTINCT sensor_id, ts FROM sightings WHERE sensor_id IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200),
g AS (SELECT sensor_id, lag(ts) OVER (PARTITION BY sensor_id ORDER BY ts) AS a, ts AS b FROM t),
o AS (SELECT * FROM g WHERE b - a > 1800)
SELECT x.sensor_id AS sensor_a, y.sensor_id AS sensor_b, greatest(x.a, y.a) AS overlap_start, least(x.b, y.b) AS overlap_end,
       least(x.b, y.b) - greatest(x.a, y.a) AS overlap_s
FROM o x JOIN o y ON x.sensor_id < y.sensor_id AND greatest(x.a, y.a) < least(x.b, y.b)
