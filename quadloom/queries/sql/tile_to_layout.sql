WITH covering AS (
    SELECT *, unnest(range(col_min, col_max + 1))::INT AS tile_col
    FROM (
        SELECT *, unnest(range(row_min, row_max + 1))::INT AS tile_row
        FROM (SELECT *, 256 AS size FROM chunk_bounds WHERE zoom = 15)
    )
),
across AS (
    SELECT layer, zoom, tile_col, tile_row, source_id, chunk_col, chunk_row, size, i,
           floor((-h + (tile_col + (i + 0.5) / size) * (2 * h / 2 ** zoom) - xmin) / cell_width
                 + 1e-6) AS x
    FROM (SELECT *, unnest(range(size)) AS i FROM covering)
    WHERE x >= 0 AND x < n_cols
),
down AS (
    SELECT layer, zoom, tile_col, tile_row, source_id, chunk_col, chunk_row, j,
           floor((ymax - (h - (tile_row + (j + 0.5) / size) * (2 * h / 2 ** zoom))) / cell_height
                 + 1e-6) AS y
    FROM (SELECT *, unnest(range(size)) AS j FROM covering)
    WHERE y >= 0 AND y < n_rows
),
sampled AS (
    SELECT layer, zoom, tile_col, tile_row, band, j * size + i + 1 AS pos,
           arg_min(v, source_id) FILTER (v IS NOT NULL) AS v
    FROM across
    JOIN down USING (layer, zoom, tile_col, tile_row, source_id, chunk_col, chunk_row)
    JOIN chunk_cells USING (source_id, chunk_col, chunk_row, x, y)
    WHERE band = 0
    GROUP BY ALL
)
SELECT layer, tile_col, tile_row, sources,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM (
    SELECT layer, tile_col, tile_row, count(DISTINCT source_id) AS sources
    FROM covering
    GROUP BY ALL
)
LEFT JOIN sampled USING (layer, tile_col, tile_row)
GROUP BY ALL
