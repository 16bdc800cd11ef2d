WITH firsts AS (
    SELECT layer, zoom, arg_min(tile_col, zkey) AS tile_col, arg_min(tile_row, zkey) AS tile_row,
           count(*) AS tiles
    FROM tile_shapes
    WHERE zoom = 14
    GROUP BY ALL
),
described AS (
    SELECT layer, zoom, string_agg(name, ',' ORDER BY name) AS names,
           max(fields ->> 'key_type') FILTER (name = 'header') AS key_type,
           max(fields ->> 'value_type') FILTER (name = 'header') AS value_type
    FROM readable_attributes
    GROUP BY ALL
)
SELECT layer, key_type, value_type, coalesce(names, '') AS attribute_names, tiles,
       tile_col, tile_row, layer || '-14-first.png' AS path,
       sum(grey)::BIGINT AS color_sum, sum(grey * pos)::DOUBLE AS weighted
FROM firsts
JOIN tile_pixels USING (layer, zoom, tile_col, tile_row)
LEFT JOIN described USING (layer, zoom)
GROUP BY ALL
