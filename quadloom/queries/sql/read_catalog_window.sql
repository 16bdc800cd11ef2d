SELECT layer, zoom, tile_col, tile_row, band, col_min, col_max, row_min, row_max, n, total, weighted
FROM tile_sums
JOIN (
    SELECT layer, zoom,
           (max(tile_col) - min(tile_col) + 1) // 4 AS cols_left_out,
           (max(tile_row) - min(tile_row) + 1) // 4 AS rows_left_out,
           min(tile_col) + cols_left_out AS col_min, max(tile_col) - cols_left_out AS col_max,
           min(tile_row) + rows_left_out AS row_min, max(tile_row) - rows_left_out AS row_max
    FROM sound_tiles
    GROUP BY layer, zoom
) USING (layer, zoom)
WHERE tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max
