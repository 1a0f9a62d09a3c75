-- Heat map cells with the strongest reading of their own sensor.
WITH readings AS (
    SELECT sensor_id, ts - ts % 600 AS bucket_start, device, rssi FROM sightings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND device IS NOT NULL AND rssi IS NOT NULL
      AND ts BETWEEN 1435140000 AND 1435399200
), scores AS (
    SELECT bucket_start, device, sensor_id, sum(100 + rssi) AS score FROM readings GROUP BY ALL
), assigned AS (
    SELECT device, bucket_start, coalesce(first(sensor_id ORDER BY score DESC, sensor_id)
               FILTER (WHERE score > 0 AND NOT isnan(score)), 0) AS sensor_id
    FROM scores GROUP BY device, bucket_start
), cells AS (
    SELECT sensor_id, bucket_start, count(*) AS n_devices FROM assigned GROUP BY ALL
), peaks AS (
    SELECT sensor_id, bucket_start, max(rssi) FILTER (WHERE NOT isnan(rssi)) AS peak_rssi FROM readings GROUP BY ALL
)
SELECT sensor_id::INTEGER AS sensor_id, bucket_start::BIGINT AS bucket_start, n_devices::BIGINT AS n_devices, peak_rssi
FROM cells LEFT JOIN peaks USING (sensor_id, bucket_start)
