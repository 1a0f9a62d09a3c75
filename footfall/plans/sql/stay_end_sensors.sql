-- Documented stays by the strongest sensor in their first and last bucket.
WITH scores AS (
    SELECT ts - ts % 600 AS bucket, device, sensor_id, sum(100 + rssi) AS score FROM sightings
    WHERE sensor_id IS NOT NULL AND device IS NOT NULL AND rssi IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
    GROUP BY ALL
), assigned AS (
    SELECT device, bucket, first(sensor_id ORDER BY score DESC, sensor_id) AS sensor_id
    FROM scores WHERE score > 0 AND NOT isnan(score) GROUP BY ALL
), times AS (
    SELECT DISTINCT device, ts FROM sightings WHERE device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
), marked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY device ORDER BY ts) <= 3600 THEN 0 ELSE 1 END AS fresh FROM times
), numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY device ORDER BY ts ROWS UNBOUNDED PRECEDING) AS stay FROM marked
), stays AS (
    SELECT device, min(ts) AS a, max(ts) AS b FROM numbered GROUP BY device, stay
)
SELECT coalesce(s.sensor_id, 0)::INTEGER AS start_sensor, coalesce(e.sensor_id, 0)::INTEGER AS end_sensor,
       count(*)::BIGINT AS n_stays, sum(b - a)::BIGINT AS total_s
FROM stays
LEFT JOIN assigned s ON s.device = stays.device AND s.bucket = a - a % 600
LEFT JOIN assigned e ON e.device = stays.device AND e.bucket = b - b % 600
GROUP BY ALL
