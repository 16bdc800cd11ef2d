SELECT band, x::INT AS x, y::INT AS y, v AS value
FROM tile_cells
WHERE layer = 'basemap_rgb' AND zoom = 15 AND tile_col = 18310 AND tile_row = 11204
