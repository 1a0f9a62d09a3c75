-- Devices whose stays start on at least two festival days.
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
), stays AS (
    SELECT device, min(ts) AS start_ts, max(ts) - min(ts) AS duration_s FROM n GROUP BY device, stay_no
)
SELECT device, count(DISTINCT (start_ts - 1435140000) // 86400)::BIGINT AS n_days, count(*)::BIGINT AS n_stays, sum(duration_s)::BIGINT AS total_s
FROM stays GROUP BY device HAVING count(DISTINCT (start_ts - 1435140000) // 86400) >= 2
