-- Lists, devices and mentions per non-empty zone item.
WITH items AS (
    SELECT row_id, device, regexp_replace(unnest(string_split(text, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM route_lists WHERE text IS NOT NULL
)
SELECT item AS zone, count(DISTINCT row_id)::BIGINT AS n_lists, count(DISTINCT device)::BIGINT AS n_devices, count(*)::BIGINT AS n_mentions
FROM items WHERE item <> '' GROUP BY item
