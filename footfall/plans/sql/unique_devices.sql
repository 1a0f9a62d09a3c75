-- Distinct devices seen in the festival period.
SELECT DISTINCT device, 'is observed' AS status FROM sightings
WHERE ts IS NOT NULL AND device IS NOT NULL AND ts BETWEEN 1435140000 AND 1435399200
