SELECT layer, zoom, count(tile_col) AS tiles, coalesce(sum(copies - 1), 0)::BIGINT AS repeats,
       count(*) FILTER (NOT sound) AS damaged,
       count(*) FILTER (sound AND len([1 FOR cell IN flatten(tile.bands) IF isfinite(cell)]) = 0)
           AS blank,
       count(headers.name) > 0 AS has_header,
       count(declared_levels.layer) > 0 AS has_metadata,
       CASE WHEN count(col_min + col_max + row_min + row_max) > 0 THEN count(*) FILTER (
           sound
           AND NOT (tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max)
       ) END AS out_of_bounds,
       CASE WHEN count(declared_cell_type) > 0
            THEN count(*) FILTER (sound AND tile.cell_type <> declared_cell_type)
       END AS wrong_type
FROM (SELECT layer, zoom FROM layer_tiles UNION SELECT layer, zoom FROM catalog_attributes)
LEFT JOIN screened_tiles USING (layer, zoom)
LEFT JOIN declared_levels USING (layer, zoom)
LEFT JOIN (
    SELECT * FROM readable_attributes WHERE name = 'header' AND fields IS NOT NULL
) AS headers USING (layer, zoom)
GROUP BY layer, zoom
