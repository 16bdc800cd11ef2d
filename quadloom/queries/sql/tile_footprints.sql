SELECT DISTINCT zoom, tile_col, tile_row,
       (2 ** zoom)::INT AS layout_cols, (2 ** zoom)::INT AS layout_rows, span / 256 AS cell_size,
       -h + tile_col * span AS xmin, h - (tile_row + 1) * span AS ymin,
       -h + (tile_col + 1) * span AS xmax, h - tile_row * span AS ymax
FROM valid_requests
JOIN grid_zooms USING (zoom)
WHERE tile_col < 2 ** zoom AND tile_row < 2 ** zoom
