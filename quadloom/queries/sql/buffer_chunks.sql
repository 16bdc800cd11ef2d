WITH padded AS (
    SELECT source_id, chunk_col, chunk_row, unnest(range(band_count))::INT AS band,
           x_off - 1 AS x_off, y_off - 1 AS y_off, n_cols + 2 AS n_cols, n_rows + 2 AS n_rows,
           xmin - cell_width AS xmin, ymin - cell_height AS ymin,
           xmax + cell_width AS xmax, ymax + cell_height AS ymax
    FROM chunk_shapes
),
places AS (
    SELECT *, x_off + (pos - 1) % n_cols AS image_x, y_off + (pos - 1) // n_cols AS image_y
    FROM (SELECT *, unnest(range(1, n_cols * n_rows + 1)) AS pos FROM padded)
)
SELECT places.* EXCLUDE (pos, image_x, image_y),
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM places
LEFT JOIN (
    SELECT source_id, band, x_off + x AS image_x, y_off + y AS image_y, v FROM chunk_cells
) USING (source_id, band, image_x, image_y)
GROUP BY ALL
