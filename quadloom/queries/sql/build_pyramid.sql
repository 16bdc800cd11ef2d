WITH RECURSIVE levels AS (
    SELECT layer, zoom, band, n_cols, cell_type, false AS derived,
           tile_col::BIGINT * n_cols + x AS world_x, tile_row::BIGINT * n_cols + y AS world_y, v
    FROM tile_cells
    SEMI JOIN (SELECT layer, max(zoom) AS zoom FROM tile_shapes GROUP BY ALL) USING (layer, zoom)
    UNION ALL
    SELECT layer, zoom - 1, band, n_cols, cell_type, true, world_x // 2, world_y // 2,
           CASE WHEN cell_type LIKE 'float%' THEN avg(v) ELSE floor(avg(v) + 0.5) END
    FROM levels
    WHERE zoom > 0
    GROUP BY layer, zoom, band, n_cols, cell_type, world_x // 2, world_y // 2
),
placed AS (
    SELECT *, (world_x // n_cols)::INT AS tile_col, (world_y // n_cols)::INT AS tile_row,
           world_y % n_cols * n_cols + world_x % n_cols + 1 AS pos
    FROM levels
    WHERE derived
)
SELECT layer, zoom, tile_col, tile_row, band,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM placed
GROUP BY ALL
