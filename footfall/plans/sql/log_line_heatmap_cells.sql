-- Heat map cells from the log lines the heat map job keeps.
WITH p AS (
    SELECT line_id, file, line,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM log_lines
), t AS (
    SELECT line_id, len(f) AS n, f[4] AS device,
           coalesce(regexp_full_match(f[3], '[+-]?[0-9]+'), false) AS time_int,
           CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS ts,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS sensor_id,
           CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                       '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                THEN TRY_CAST(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rssi
    FROM p
), readings AS (
    SELECT sensor_id, ts, device, rssi FROM t
    WHERE n >= 4 AND time_int AND coalesce(ts BETWEEN 1435140000 AND 1435399200, false) AND sensor_id IS NOT NULL AND rssi IS NOT NULL
), scores AS (
    SELECT ts - ts % 600 AS bucket_start, device, sensor_id, sum(100 + rssi) AS score FROM readings GROUP BY ALL
), ranked AS (
    SELECT *, max(score) FILTER (WHERE score > 0 AND NOT isnan(score)) OVER (PARTITION BY device, bucket_start) AS best FROM scores
), assigned AS (
    SELECT device, bucket_start, coalesce(min(sensor_id) FILTER (WHERE score = best AND score > 0 AND NOT isnan(score)), 0) AS sensor_id
    FROM ranked GROUP BY device, bucket_start
)
SELECT sensor_id::INTEGER AS sensor_id, bucket_start::BIGINT AS bucket_start, count(*)::BIGINT AS n_devices FROM assigned GROUP BY ALL
