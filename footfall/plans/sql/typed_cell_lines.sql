-- Typed cell rows from heat map output lines that parse, hidden files skipped.
WITH v AS (
    SELECT * FROM cell_lines
    WHERE NOT (regexp_extract(file, '([^/]*)$', 1) LIKE '.%' OR regexp_extract(file, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\')
), p AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM v
), k AS (
    SELECT *, f[2] AS cnt,
           CASE WHEN f[1] = '' THEN [''] WHEN regexp_replace(f[1], ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(f[1], ',+$', ''), ',') END AS kp
    FROM p
), t AS (
    SELECT line_id, len(kp) AS parts,
           CASE WHEN regexp_full_match(kp[1], '[+-]?[0-9]+') THEN TRY_CAST(kp[1] AS INTEGER) END AS sensor_id,
           CASE WHEN regexp_full_match(kp[2], '[+-]?[0-9]+') THEN TRY_CAST(kp[2] AS BIGINT) END AS bucket_start,
           CASE WHEN regexp_full_match(cnt, '[+-]?[0-9]+') THEN TRY_CAST(cnt AS INTEGER) END AS n
    FROM k
)
SELECT line_id, sensor_id, bucket_start, n::BIGINT AS n_devices FROM t
WHERE parts = 2 AND sensor_id IS NOT NULL AND bucket_start IS NOT NULL AND n IS NOT NULL
