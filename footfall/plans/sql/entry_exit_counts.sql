-- Devices whose first and last non-zero assignment is at each sensor.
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
), ends AS (
    SELECT device, arg_min(sensor_id, bucket_start) AS entry, arg_max(sensor_id, bucket_start) AS exit
    FROM assigned WHERE sensor_id <> 0 GROUP BY device
), e AS (
    SELECT entry AS sensor_id, 1 AS e, 0 AS x FROM ends UNION ALL SELECT exit, 0, 1 FROM ends
)
SELECT sensor_id::INTEGER AS sensor_id, sum(e)::BIGINT AS n_entries, sum(x)::BIGINT AS n_exits FROM e GROUP BY sensor_id
