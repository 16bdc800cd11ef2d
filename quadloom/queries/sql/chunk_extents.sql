SELECT source_id, chunk_col, chunk_row,
       row_number() OVER (PARTITION BY source_id ORDER BY chunk_row, chunk_col) AS ordinal,
       xmin, ymin, xmax, ymax, n_cols, n_rows
FROM chunk_shapes
