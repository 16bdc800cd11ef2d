SELECT layer, zoom, arg_min(tile_col, zkey) AS tile_col, arg_min(tile_row, zkey) AS tile_row,
       count(*) AS tiles
FROM tile_shapes
GROUP BY ALL
