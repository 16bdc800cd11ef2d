-- Each stored tile once, with its number of copies and whether it is sound.
SELECT *, count(*) OVER same_key AS copies,
       coalesce(
           tile.cols > 0 AND tile.rows > 0 AND len(tile.bands) > 0
           AND tile.cell_type IN ('int8', 'uint8', 'int16', 'uint16', 'int32', 'float32', 'float64')
           AND list_bool_and([len(band) IS NOT DISTINCT FROM tile.cols::BIGINT * tile.rows
                              FOR band IN tile.bands]),
           false) AS sound
FROM layer_tiles
WINDOW same_key AS (PARTITION BY layer, zoom, tile_col, tile_row)
QUALIFY row_number() OVER same_key = 1
