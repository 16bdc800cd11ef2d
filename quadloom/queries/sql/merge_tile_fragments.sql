SELECT layer, zoom, tile_col, tile_row, band, fragments,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM (
    SELECT layer, zoom, tile_col, tile_row, band, pos, count(*) AS fragments,
           arg_min(v, update_id) FILTER (v IS NOT NULL) AS v
    FROM update_cells
    WHERE kind = 'patch'
    GROUP BY ALL
)
GROUP BY ALL
