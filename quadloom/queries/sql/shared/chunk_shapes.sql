-- The sound chunks without their cells.
SELECT * EXCLUDE (tile, extent), extent.*, tile.cols AS n_cols, tile.rows AS n_rows,
       tile.cell_type AS cell_type, len(tile.bands) AS band_count,
       (extent.xmax - extent.xmin) / tile.cols AS cell_width,
       (extent.ymax - extent.ymin) / tile.rows AS cell_height
FROM sound_chunks
