SELECT layer, zoom, xmin, ymin, xmax, ymax, col_min, col_max, row_min, row_max, last_decoded_at
FROM layer_bounds
WHERE zoom BETWEEN 15 AND 18
