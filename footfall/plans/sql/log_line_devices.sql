-- Distinct devices of log lines the unique-devices job keeps.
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
)
SELECT DISTINCT device, 'is observed' AS status FROM t
WHERE n >= 4 AND time_int AND coalesce(ts BETWEEN 1435140000 AND 1435399200, false)
