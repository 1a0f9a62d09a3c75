-- Rows more than 600 s behind the latest time received with a smaller record_id, per sensor.
WITH r AS (SELECT * FROM sightings WHERE ts BETWEEN 1435140000 AND 1435399200),
h AS (SELECT sensor_id, ts, max(ts) OVER (ORDER BY record_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high FROM r)
SELECT sensor_id::INTEGER AS sensor_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE high - ts > 600)::BIGINT AS n_late,
       max(high - ts) FILTER (WHERE high - ts > 600)::BIGINT AS max_lateness_s
FROM h GROUP BY sensor_id
