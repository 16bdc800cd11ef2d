WITH images AS (
    SELECT DISTINCT source_id, source_cols, source_rows,
           greatest(1, source_cols // 2) AS new_cols, greatest(1, source_rows // 2) AS new_rows
    FROM chunk_shapes
),
across AS (
    SELECT source_id, new_cols, i, (2 * i + 1) * source_cols // (2 * new_cols) AS image_x
    FROM (SELECT *, unnest(range(new_cols)) AS i FROM images)
),
down AS (
    SELECT source_id, new_rows, j, (2 * j + 1) * source_rows // (2 * new_rows) AS image_y
    FROM (SELECT *, unnest(range(new_rows)) AS j FROM images)
)
SELECT source_id, band, (i // 256)::INT AS block_col, (j // 256)::INT AS block_row,
       new_cols, new_rows, count(*) AS n, sum(v) AS total,
       sum(v * (j % 256 * 256 + i % 256 + 1)) AS weighted
FROM (SELECT source_id, band, x_off + x AS image_x, y_off + y AS image_y, v FROM chunk_cells)
JOIN across USING (source_id, image_x)
JOIN down USING (source_id, image_y)
WHERE v IS NOT NULL
GROUP BY ALL
