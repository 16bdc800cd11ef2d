WITH nearest AS (
    SELECT wanted.*, held.zoom AS from_zoom, wanted.zoom - held.zoom AS up, size
    FROM (
        SELECT layer, zoom, tile_col, tile_row, count(*) AS requests
        FROM valid_requests
        GROUP BY ALL
    ) AS wanted
    JOIN tile_shapes AS held USING (layer)
    WHERE up >= 0
      AND floor(wanted.tile_col / 2 ** up) = held.tile_col
      AND floor(wanted.tile_row / 2 ** up) = held.tile_row
    QUALIFY up = min(up) OVER (PARTITION BY layer, wanted.zoom, wanted.tile_col, wanted.tile_row)
),
answers AS (
    SELECT *, (tile_col::BIGINT * size + (pos - 1) % size) >> up AS world_x,
           (tile_row::BIGINT * size + (pos - 1) // size) >> up AS world_y
    FROM (SELECT *, unnest(range(1, size * size + 1)) AS pos FROM nearest WHERE up > 0)
)
SELECT layer, zoom, tile_col, tile_row, from_zoom, requests,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM answers
JOIN (
    SELECT layer, zoom AS from_zoom, v,
           tile_col::BIGINT * n_cols + x AS world_x, tile_row::BIGINT * n_cols + y AS world_y
    FROM tile_cells
    WHERE band = 0
) USING (layer, from_zoom, world_x, world_y)
GROUP BY ALL
