-- The sound tiles without their cells, and their place in Z-order.
SELECT layer, zoom, tile_col, tile_row,
       tile.cols AS size, tile.cell_type AS cell_type, len(tile.bands) AS band_count,
       list_sum([((tile_col::BIGINT >> i & 1) + 2 * (tile_row::BIGINT >> i & 1)) << (2 * i)
                 FOR i IN range(30)])::BIGINT AS zkey
FROM sound_tiles
