-- Route lists rebuilt from their trimmed items, joined with ',' in order.
WITH items AS (
    SELECT row_id, generate_subscripts(string_split(text, ','), 1) AS pos,
           regexp_replace(unnest(string_split(text, ',')), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS item
    FROM route_lists WHERE text IS NOT NULL
)
SELECT row_id, string_agg(item, ',' ORDER BY pos) AS text, count(*)::INTEGER AS n_items FROM items GROUP BY row_id
