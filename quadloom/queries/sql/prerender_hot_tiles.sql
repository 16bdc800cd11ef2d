SELECT layer,
       row_number() OVER (PARTITION BY layer ORDER BY requests DESC, zoom, tile_col, tile_row)::INT
           AS rank,
       zoom, tile_col, tile_row, requests,
       format('{}/{}-{}-{}.png', layer, zoom, tile_col, tile_row) AS path, color_sum
FROM (SELECT layer, zoom, tile_col, tile_row, count(*) AS requests FROM valid_requests GROUP BY ALL)
JOIN tile_images USING (layer, zoom, tile_col, tile_row)
QUALIFY rank <= 10
