-- Count, total, maximum and truncated mean of positive durations in stay lines.
WITH p AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f
    FROM stay_lines
), d AS (
    SELECT TRY_CAST(f[2] AS INTEGER)::BIGINT AS s FROM p
    WHERE regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) > 0
)
SELECT count(*)::BIGINT AS n_stays, sum(s)::BIGINT AS total_s, max(s)::BIGINT AS max_s,
       (sum(s) // count(*))::BIGINT AS avg_s
FROM d HAVING count(*) > 0
