-- Lower-cased devices with several exact spellings.
SELECT lower(device) AS device_lower, count(DISTINCT device)::BIGINT AS n_spellings, count(*)::BIGINT AS n_rows
FROM sightings WHERE device IS NOT NULL AND device <> '' GROUP BY 1 HAVING count(DISTINCT device) >= 2
