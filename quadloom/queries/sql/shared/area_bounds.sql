-- The valid areas that cover keys, with the bounds of those.
SELECT * EXCLUDE (span, first_col, last_col, first_row, last_row),
       greatest(first_col, 0)::INT AS col_min, least(last_col, 2 ** zoom - 1)::INT AS col_max,
       greatest(first_row, 0)::INT AS row_min, least(last_row, 2 ** zoom - 1)::INT AS row_max
FROM (
    SELECT *,
           floor((xmin + h) / span + 1e-6) AS first_col,
           greatest(first_col, ceil((xmax + h) / span - 1e-6) - 1) AS last_col,
           floor((h - ymax) / span + 1e-6) AS first_row,
           greatest(first_row, ceil((h - ymin) / span - 1e-6) - 1) AS last_row
    FROM valid_areas JOIN grid_zooms USING (zoom)
)
WHERE last_col >= 0 AND last_row >= 0 AND first_col < 2 ** zoom AND first_row < 2 ** zoom
