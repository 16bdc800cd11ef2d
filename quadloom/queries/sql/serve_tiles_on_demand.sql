WITH covering AS (
    SELECT *, 256 AS size
    FROM (SELECT DISTINCT layer, zoom, tile_col, tile_row FROM valid_requests)
    JOIN chunk_bounds USING (layer, zoom)
    WHERE tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max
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
),
colored AS (
    SELECT *,
           CASE WHEN v IS NULL THEN 0
                WHEN has_palette THEN coalesce(rgba, 0)
                ELSE least(greatest(trunc(v), 0), 255)::BIGINT * 16843008 + 255
           END AS color
    FROM (
        SELECT DISTINCT layer, zoom, tile_col, tile_row,
               layer IN (SELECT layer FROM layer_palettes) AS has_palette
        FROM covering
    )
    LEFT JOIN sampled USING (layer, zoom, tile_col, tile_row)
    LEFT JOIN (SELECT layer, value AS v, rgba FROM layer_palettes) USING (layer, v)
),
images AS (
    SELECT layer, zoom, tile_col, tile_row,
           if(has_palette, 'image/png', 'image/jpeg') AS media_type,
           count(v) AS n, sum(color)::BIGINT AS color_sum,
           coalesce(sum(color * pos), 0)::DOUBLE AS weighted
    FROM colored
    GROUP BY ALL
)
SELECT request_id,
       CASE WHEN status <> 'valid' THEN 'invalid'
            WHEN (tile_col BETWEEN col_min AND col_max AND tile_row BETWEEN row_min AND row_max)
                IS NOT TRUE THEN 'out_of_bounds'
            WHEN media_type IS NULL THEN 'missing'
            ELSE 'ok'
       END AS status,
       media_type, n, color_sum, weighted
FROM parsed_requests
LEFT JOIN layer_bounds USING (layer, zoom)
LEFT JOIN images USING (layer, zoom, tile_col, tile_row)
