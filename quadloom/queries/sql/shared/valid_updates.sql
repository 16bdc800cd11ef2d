-- Each valid update once, numbered in the order in which it applies to its key.
SELECT *, row_number() OVER (PARTITION BY layer, zoom, tile_col, tile_row
                             ORDER BY issued_at, update_id) AS turn
FROM (SELECT DISTINCT ON (update_id) * FROM tile_updates)
WHERE kind = 'delete'
   OR kind IN ('put', 'patch') AND coalesce(
           tile.cols > 0 AND tile.rows > 0 AND len(tile.bands) > 0
           AND tile.cell_type IN ('int8', 'uint8', 'int16', 'uint16', 'int32', 'float32', 'float64')
           AND list_bool_and([len(band) IS NOT DISTINCT FROM tile.cols::BIGINT * tile.rows
                              FOR band IN tile.bands]),
           false)
