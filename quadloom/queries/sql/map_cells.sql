SELECT layer, zoom, tile_col, tile_row, band,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted,
       min(v) AS min_value, max(v) AS max_value
FROM (SELECT * REPLACE (0.5 * v + 10 AS v) FROM tile_cells)
GROUP BY ALL
