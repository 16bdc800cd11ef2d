SELECT layer, zoom, tile_col, tile_row, band, last_update_id,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM updated_cells
JOIN update_histories USING (layer, zoom, tile_col, tile_row)
GROUP BY ALL
