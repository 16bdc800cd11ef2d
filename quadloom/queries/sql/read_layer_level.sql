SELECT layer, tile_col, tile_row, band, crs, declared_cell_type, declared_tile_size,
       n, total, weighted
FROM tile_sums
LEFT JOIN declared_levels USING (layer, zoom)
WHERE zoom = 14
