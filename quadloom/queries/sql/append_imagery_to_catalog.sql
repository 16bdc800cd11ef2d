WITH finest AS (
    SELECT layer, size, cell_type, band_count, max(zoom) AS zoom FROM tile_shapes GROUP BY ALL
),
covering AS (
    SELECT *, unnest(range(col_min, col_max + 1))::INT AS tile_col
    FROM (
        SELECT *, unnest(range(row_min, row_max + 1))::INT AS tile_row
        FROM chunk_bounds
        JOIN finest USING (layer, zoom, cell_type, band_count)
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
    GROUP BY ALL
),
stored_cells AS (
    SELECT * FROM tile_cells SEMI JOIN finest USING (layer, zoom)
),
merged AS (
    SELECT layer, zoom, tile_col, tile_row, band, pos, coalesce(sampled.v, stored_cells.v) AS v,
           count(sampled.v) OVER same_key > 0 AS received, count(x) OVER same_key > 0 AS existed
    FROM sampled
    FULL JOIN stored_cells USING (layer, zoom, tile_col, tile_row, band, pos)
    WINDOW same_key AS (PARTITION BY layer, zoom, tile_col, tile_row)
)
SELECT layer, zoom, tile_col, tile_row, band,
       CASE WHEN NOT existed THEN 'inserted' WHEN received THEN 'updated' ELSE 'kept' END AS change,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM merged
WHERE received OR existed
GROUP BY ALL
