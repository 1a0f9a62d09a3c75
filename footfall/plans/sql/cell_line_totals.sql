-- Partial heat map counts summed per key text, hidden files skipped.
WITH v AS (
    SELECT * FROM cell_lines
    WHERE NOT (regexp_extract(file, '([^/]*)$', 1) LIKE '.%' OR regexp_extract(file, '([^/]*)$', 1) LIKE '\_%' ESCAPE '\')
), p AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM v
), k AS (
    SELECT *, f[1] AS key, f[2] AS cnt,
           CASE WHEN f[1] = '' THEN [''] WHEN regexp_replace(f[1], ',+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(f[1], ',+$', ''), ',') END AS kp
    FROM p
)
SELECT kp[1] AS sensor, kp[2] AS bucket, sum(TRY_CAST(cnt AS INTEGER))::BIGINT AS n_devices
FROM k
WHERE cnt IS NOT NULL AND regexp_full_match(cnt, '[+-]?[0-9]+') AND TRY_CAST(cnt AS INTEGER) IS NOT NULL
  AND len(kp) = 2
GROUP BY ALL
