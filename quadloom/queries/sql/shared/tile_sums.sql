SELECT layer, zoom, tile_col, tile_row, band,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM tile_cells
GROUP BY ALL
