-- Every cell of the sound tiles in grey, in true colour, and as it is displayed.
SELECT layer, zoom, tile_col, tile_row, pos, band_count,
       CASE WHEN first_band IS NULL THEN 0 ELSE red * 16843008 + 255 END AS grey,
       CASE WHEN valued = 0 THEN 0
            ELSE red * 16777216 + green * 65536 + blue * 256 + coalesce(alpha, 255)
       END AS true_color,
       CASE WHEN layer IN (SELECT layer FROM layer_palettes) THEN coalesce(rgba, 0)
            WHEN band_count >= 3 THEN true_color
            ELSE grey
       END AS color
FROM (
    SELECT layer, zoom, tile_col, tile_row, pos, band_count, count(v) AS valued,
           max(v) FILTER (band = 0) AS first_band,
           max(level) FILTER (band = 0) AS red, max(level) FILTER (band = 1) AS green,
           max(level) FILTER (band = 2) AS blue, max(level) FILTER (band = 3) AS alpha
    FROM (SELECT *, least(greatest(trunc(coalesce(v, 0)), 0), 255)::BIGINT AS level FROM tile_cells)
    WHERE band < 4
    GROUP BY ALL
)
LEFT JOIN (SELECT layer, value AS first_band, rgba FROM layer_palettes) USING (layer, first_band)
