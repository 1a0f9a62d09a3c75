-- Maximum and truncated mean of positive stays under the running-duration walk.
WITH RECURSIVE t AS (
    SELECT DISTINCT device, ts FROM sightings
    WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
), seq AS (
    SELECT device, ts, row_number() OVER (PARTITION BY device ORDER BY ts) AS i,
           ts - lag(ts) OVER (PARTITION BY device ORDER BY ts) AS g
    FROM t
), walk(device, i, d, emitted) AS (
    SELECT device, i, 0::BIGINT, NULL::BIGINT FROM seq WHERE i = 1
    UNION ALL
    SELECT s.device, s.i,
           CASE WHEN s.g > 3600 AND w.d > 0 THEN 0 ELSE w.d + s.g END,
           CASE WHEN s.g > 3600 AND w.d > 0 THEN w.d END
    FROM walk w JOIN seq s ON s.device = w.device AND s.i = w.i + 1
), stats AS (
    SELECT count(*) AS n, sum(emitted) AS total, max(emitted) AS mx FROM walk WHERE emitted > 0
)
SELECT 'Maximum duration' AS metric, mx::BIGINT AS seconds FROM stats WHERE n > 0
UNION ALL
SELECT 'Average duration', (total // n)::BIGINT FROM stats WHERE n > 0
