SELECT layer, zoom, tile_col, tile_row, count(rgba) AS listed, count(v) - count(rgba) AS unlisted,
       count(*) - count(v) AS missing, coalesce(sum(rgba), 0)::BIGINT AS color_sum,
       coalesce(sum(rgba * pos), 0)::DOUBLE AS weighted
FROM tile_cells
LEFT JOIN (SELECT layer, value AS v, rgba FROM layer_palettes) USING (layer, v)
WHERE band = 0 AND layer IN (SELECT layer FROM layer_palettes)
GROUP BY ALL
