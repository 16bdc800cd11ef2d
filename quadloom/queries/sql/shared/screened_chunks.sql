-- Each chunk once, with its number of copies and whether it is sound.
SELECT *, count(*) OVER chunk AS copies,
       coalesce(
           tile.cols > 0 AND tile.rows > 0 AND len(tile.bands) > 0
           AND tile.cell_type IN ('int8', 'uint8', 'int16', 'uint16', 'int32', 'float32', 'float64')
           AND list_bool_and([len(band) IS NOT DISTINCT FROM tile.cols::BIGINT * tile.rows
                              FOR band IN tile.bands]),
           false)
       AND coalesce(
           isfinite(extent.xmin) AND isfinite(extent.xmax) AND extent.xmin < extent.xmax
           AND isfinite(extent.ymin) AND isfinite(extent.ymax) AND extent.ymin < extent.ymax,
           false) AS sound
FROM raster_chunks
WINDOW chunk AS (PARTITION BY source_id, chunk_col, chunk_row)
QUALIFY row_number() OVER chunk = 1
