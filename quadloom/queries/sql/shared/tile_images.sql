SELECT layer, zoom, tile_col, tile_row, sqrt(count(*))::INT AS width,
       sum(color)::BIGINT AS color_sum, sum(color * pos)::DOUBLE AS weighted
FROM tile_pixels
GROUP BY ALL
