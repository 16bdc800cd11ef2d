SELECT layer, zoom, tile_col, tile_row, sum(true_color)::BIGINT AS rgba_sum,
       sum(argb)::BIGINT AS argb_sum, sum(argb * pos)::DOUBLE AS weighted,
       count(*) FILTER (true_color % 256 = 0) AS transparent
FROM (SELECT *, true_color % 256 * 16777216 + true_color // 256 AS argb FROM tile_pixels)
WHERE band_count >= 3
GROUP BY ALL
