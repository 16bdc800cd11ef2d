SELECT request_id, layer, zoom, tile_col, tile_row
FROM valid_requests
JOIN declared_levels USING (layer, zoom)
WHERE tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max
