WITH measured AS (
    SELECT layer, crs, cell_type, count(DISTINCT source_id) AS sources, count(*) AS chunks,
           min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax,
           min(cell_width) AS cell_width, min(cell_height) AS cell_height
    FROM chunk_shapes
    WHERE crs IS NOT NULL
    GROUP BY ALL
),
bounded AS (
    SELECT * EXCLUDE (span, first_col, last_col, first_row, last_row),
           greatest(first_col, 0)::INT AS col_min, least(last_col, 2 ** zoom - 1)::INT AS col_max,
           greatest(first_row, 0)::INT AS row_min, least(last_row, 2 ** zoom - 1)::INT AS row_max
    FROM (
        SELECT *,
               floor((xmin + h) / span + 1e-6) AS first_col,
               greatest(first_col, ceil((xmax + h) / span - 1e-6) - 1) AS last_col,
               floor((h - ymax) / span + 1e-6) AS first_row,
               greatest(first_row, ceil((h - ymin) / span - 1e-6) - 1) AS last_row
        FROM (SELECT *, 15 AS zoom FROM measured WHERE crs = 'EPSG:3857')
        JOIN grid_zooms USING (zoom)
    )
    WHERE last_col >= 0 AND last_row >= 0 AND first_col < 2 ** zoom AND first_row < 2 ** zoom
)
SELECT measured.*, col_min, col_max, row_min, row_max
FROM measured
LEFT JOIN bounded USING (layer, crs, cell_type)
