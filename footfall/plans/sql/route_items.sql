-- One row per comma-separated item of each route list, trimmed of characters up to U+0020.
SELECT row_id, device, (generate_subscripts(string_split(text, ','), 1) - 1)::INTEGER AS pos,
       regexp_replace(unnest(string_split(text, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
FROM route_lists WHERE text IS NOT NULL
