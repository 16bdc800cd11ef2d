-- The band-0 cells of the tiles under each area, and whether their centres are inside it.
SELECT area_id, tile_col, tile_row, pos, v,
       -h + (tile_col + (x + 0.5) / n_cols) * (2 * h / 2 ** zoom) AS centre_x,
       h - (tile_row + (y + 0.5) / n_cols) * (2 * h / 2 ** zoom) AS centre_y,
       xmin <= centre_x AND centre_x < xmax AND ymin < centre_y AND centre_y <= ymax AS is_inside
FROM (
    SELECT DISTINCT area_bounds.*, tile_col, tile_row
    FROM area_bounds
    JOIN tile_shapes USING (layer, zoom)
    WHERE tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max
)
JOIN tile_cells USING (layer, zoom, tile_col, tile_row)
WHERE band = 0
