WITH sized AS (
    SELECT *,
           arg_min(xmin - x_off * cell_width, x_off) OVER (PARTITION BY source_id) AS west,
           arg_min(ymax + y_off * cell_height, y_off) OVER (PARTITION BY source_id) AS north,
           unnest([256, 8]) AS cell_size
    FROM chunk_shapes
    JOIN standard_systems USING (crs)
    WHERE crs <> 'EPSG:4326'
),
across AS (
    SELECT source_id, chunk_col, chunk_row, cell_size, i,
           x_off + (west + (i + 0.5) * cell_size - xmin) / cell_width AS u
    FROM (SELECT *, unnest(range(ceil((xmax - west) / cell_size)::BIGINT)) AS i FROM sized)
    WHERE u + 1e-6 >= x_off AND u + 1e-6 < x_off + n_cols
),
down AS (
    SELECT source_id, chunk_col, chunk_row, cell_size, j,
           y_off + (ymax - (north - (j + 0.5) * cell_size)) / cell_height AS w
    FROM (SELECT *, unnest(range(ceil((north - ymin) / cell_size)::BIGINT)) AS j FROM sized)
    WHERE w + 1e-6 >= y_off AND w + 1e-6 < y_off + n_rows
),
neighbours AS (
    SELECT *, floor(u - 0.5)::BIGINT + corner % 2 AS image_x,
           floor(w - 0.5)::BIGINT + corner // 2 AS image_y,
           (1 - abs(u - 0.5 - image_x)) * (1 - abs(w - 0.5 - image_y)) AS weight
    FROM (
        SELECT *, unnest(range(4)) AS corner
        FROM across
        JOIN down USING (source_id, chunk_col, chunk_row, cell_size)
    )
),
interpolated AS (
    SELECT source_id, cell_size, band, i, j, sum(weight * v) / sum(weight) AS mixed
    FROM neighbours
    JOIN (
        SELECT source_id, band, x_off + x AS image_x, y_off + y AS image_y, v
        FROM chunk_cells
        SEMI JOIN sized USING (source_id, chunk_col, chunk_row)
    ) USING (source_id, image_x, image_y)
    WHERE v IS NOT NULL
    GROUP BY ALL
    HAVING sum(weight) >= 1e-6
)
SELECT source_id, cell_size, band, (i // 256)::INT AS block_col, (j // 256)::INT AS block_row,
       count(*) AS n, sum(mixed) AS total, sum(mixed * (j % 256 * 256 + i % 256 + 1)) AS weighted
FROM interpolated
GROUP BY ALL
