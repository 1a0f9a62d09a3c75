-- Maximum and truncated mean of positive documented stays.
WITH t AS (
    SELECT DISTINCT device, ts FROM sightings
    WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
), g AS (
    SELECT device, ts,
           CASE WHEN ts - lag(ts) OVER (PARTITION BY device ORDER BY ts) <= 3600 THEN 0 ELSE 1 END AS new_stay
    FROM t
), n AS (
    SELECT device, ts, sum(new_stay) OVER (PARTITION BY device ORDER BY ts ROWS UNBOUNDED PRECEDING) AS stay_no
    FROM g
), s AS (
    SELECT max(ts) - min(ts) AS d FROM n GROUP BY device, stay_no
), stats AS (
    SELECT count(*) AS n, sum(d) AS total, max(d) AS mx FROM s WHERE d > 0
)
SELECT 'Maximum duration' AS metric, mx::BIGINT AS seconds FROM stats WHERE n > 0
UNION ALL
SELECT 'Average duration', (total // n)::BIGINT FROM stats WHERE n > 0
