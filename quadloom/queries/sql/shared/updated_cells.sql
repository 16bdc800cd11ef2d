-- Every cell of the tiles that exist once all valid updates have been applied.
SELECT layer, zoom, tile_col, tile_row, band, n_cols, cell_type, pos, x, y,
       arg_max(v, turn) FILTER (v IS NOT NULL) AS v
FROM (SELECT *, 0 AS turn FROM tile_cells UNION ALL BY NAME SELECT * FROM update_cells)
LEFT JOIN update_histories USING (layer, zoom, tile_col, tile_row)
WHERE updates IS NULL OR last_kind <> 'delete' AND turn >= fresh_turn
GROUP BY ALL
