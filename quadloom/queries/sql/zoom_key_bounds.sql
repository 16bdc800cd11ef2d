SELECT layer, zoom, col_min, col_max, row_min, row_max,
       (col_max - col_min + 1)::BIGINT * (row_max - row_min + 1) AS n_keys
FROM layer_bounds
