SELECT layer, zoom, tile_col, tile_row, band, zkey, cell_type, size AS tile_size, n, total, weighted
FROM tile_sums
JOIN tile_shapes USING (layer, zoom, tile_col, tile_row)
