-- Stays that cover, begin in and end in each 10 minutes of the period.
WITH t AS (
    SELECT DISTINCT device, ts FROM sightings WHERE device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
), g AS (
    SELECT device, ts, CASE WHEN ts - lag(ts) OVER (PARTITION BY device ORDER BY ts) <= 3600 THEN 0 ELSE 1 END AS new_stay FROM t
), n AS (
    SELECT device, ts, sum(new_stay) OVER (PARTITION BY device ORDER BY ts ROWS UNBOUNDED PRECEDING) AS stay_no FROM g
), s AS (
    SELECT min(ts) AS a, max(ts) AS b FROM n GROUP BY device, stay_no
), k AS (
    SELECT unnest(range(1435140000, 1435399201, 600)) AS bucket_start
)
SELECT bucket_start, count(a) AS n_present, count(*) FILTER (a BETWEEN bucket_start AND bucket_start + 599) AS n_arrived,
       count(*) FILTER (b BETWEEN bucket_start AND bucket_start + 599) AS n_left
FROM k LEFT JOIN s ON a < bucket_start + 600 AND b >= bucket_start GROUP BY bucket_start
