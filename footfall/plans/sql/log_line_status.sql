-- Per raw log line: whether the heat map, unique-device and stay jobs keep, skip or reject it.
WITH p AS (
    SELECT line_id, file, line,
           CASE WHEN line = '' THEN ['']
                WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
    FROM log_lines
), t AS (
    SELECT line_id, len(f) AS n,
           coalesce(regexp_full_match(f[3], '[+-]?[0-9]+'), false) AS time_int,
           coalesce(CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END
                    BETWEEN 1435140000 AND 1435399200, false) AS in_period,
           CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS sensor_id,
           CASE WHEN regexp_full_match(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
                                       '[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)')
                THEN TRY_CAST(regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS rssi
    FROM p
)
SELECT line_id,
       CASE WHEN n < 3 THEN 'bad' WHEN NOT time_int THEN 'skipped' WHEN n < 4 THEN 'bad'
            WHEN NOT in_period THEN 'skipped' WHEN sensor_id IS NULL OR rssi IS NULL THEN 'bad'
            ELSE 'kept' END AS heatmap,
       CASE WHEN n < 3 THEN 'bad' WHEN NOT time_int THEN 'skipped' WHEN n < 4 THEN 'bad'
            WHEN NOT in_period THEN 'skipped' ELSE 'kept' END AS devices,
       CASE WHEN n < 3 THEN 'bad' WHEN NOT time_int THEN 'skipped'
            WHEN n < 4 AND in_period THEN 'bad' WHEN n < 4 THEN 'skipped'
            WHEN NOT in_period THEN 'skipped' ELSE 'kept' END AS stays
FROM t
