-- Per-sensor quality counts of the sightings table.
WITH d AS (SELECT sensor_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM sightings) GROUP BY sensor_id)
SELECT s.sensor_id::INTEGER AS sensor_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS n_null_ts,
       count(*) FILTER (WHERE device IS NULL)::BIGINT AS n_null_device,
       count(*) FILTER (WHERE device = '')::BIGINT AS n_empty_device,
       count(*) FILTER (WHERE rssi IS NULL)::BIGINT AS n_null_rssi,
       count(*) FILTER (WHERE isnan(rssi))::BIGINT AS n_nan_rssi,
       count(*) FILTER (WHERE ts IS NOT NULL AND ts NOT BETWEEN 1435140000 AND 1435399200)::BIGINT AS n_outside_period,
       (count(*) - any_value(d.n_distinct))::BIGINT AS n_repeats
FROM sightings s JOIN d ON s.sensor_id IS NOT DISTINCT FROM d.sensor_id GROUP BY s.sensor_id
