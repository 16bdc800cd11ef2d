SELECT * FROM tile_sums
