-- Every heat map folder line whose first field names a usable location, fields copied as text.
WITH p AS (
    SELECT *, CASE WHEN line = '' THEN ['']
                   WHEN regexp_replace(replace(line, chr(9), ','), ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(replace(line, chr(9), ','), ',+$', ''), ',') END AS f
    FROM cell_lines
)
SELECT l.latitude, l.longitude, p.f[2] AS bucket, p.f[3] AS n_devices
FROM p JOIN sensor_locations l ON p.f[1] = l.location_id
WHERE l.latitude <> '' AND l.longitude <> '' AND len(p.f) >= 3
