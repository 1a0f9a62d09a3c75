-- Typed stay rows from 'device<TAB>seconds' lines with a 32-bit integer duration.
WITH p AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM stay_lines
)
SELECT line_id, f[1] AS device, TRY_CAST(f[2] AS INTEGER)::BIGINT AS duration_s FROM p
WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
