-- Every bucket from each sensor's first to last cell, with the change from the previous bucket.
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
), span AS (SELECT sensor_id, min(bucket_start) AS lo, max(bucket_start) AS hi FROM cells GROUP BY ALL),
grid AS (SELECT sensor_id, unnest(range(lo, hi + 1, 600)) AS bucket_start FROM span),
f AS (SELECT g.sensor_id, g.bucket_start, coalesce(c.n_devices, 0) AS n FROM grid g LEFT JOIN cells c USING (sensor_id, bucket_start))
SELECT sensor_id::INTEGER AS sensor_id, bucket_start::BIGINT AS bucket_start, n::BIGINT AS n_devices,
       coalesce(lag(n) OVER (PARTITION BY sensor_id ORDER BY bucket_start), 0)::BIGINT AS prev_devices,
       (n - coalesce(lag(n) OVER (PARTITION BY sensor_id ORDER BY bucket_start), 0))::BIGINT AS delta FROM f
