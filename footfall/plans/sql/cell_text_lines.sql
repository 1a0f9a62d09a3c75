-- Heat map cells as key-value text lines.
WITH readings AS (
    SELECT sensor_id, ts, device, rssi FROM sightings
    WHERE sensor_id IS NOT NULL AND ts IS NOT NULL AND device IS NOT NULL AND rssi IS NOT NULL
      AND ts BETWEEN 1435140000 AND 1435399200
), scores AS (
    SELECT ts - ts % 600 AS bucket_start, device, sensor_id, sum(100 + rssi) AS score
    FROM readings GROUP BY ALL
), ranked AS (
    SELECT *, max(score) FILTER (WHERE score > 0 AND NOT isnan(score))
              OVER (PARTITION BY device, bucket_start) AS best
    FROM scores
), assigned AS (
    SELECT device, bucket_start,
           coalesce(min(sensor_id) FILTER (WHERE score = best AND score > 0 AND NOT isnan(score)), 0) AS sensor_id
    FROM ranked GROUP BY device, bucket_start
), cells AS (
    SELECT sensor_id, bucket_start, count(*) AS n_devices FROM assigned GROUP BY ALL
)
SELECT CAST(sensor_id AS VARCHAR) || ',' || CAST(bucket_start AS VARCHAR) || chr(9) || CAST(n_devices AS VARCHAR) AS line FROM cells
