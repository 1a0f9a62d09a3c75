-- Seconds since the device's previous distinct in-period sighting time.
WITH t AS (
    SELECT DISTINCT device, ts FROM sightings
    WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
)
SELECT device, ts, (ts - lag(ts) OVER (PARTITION BY device ORDER BY ts))::BIGINT AS gap_s FROM t
