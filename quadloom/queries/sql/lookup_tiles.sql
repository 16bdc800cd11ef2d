SELECT layer, zoom, tile_col, tile_row, count(*) AS requests, n, total, weighted
FROM valid_requests
LEFT JOIN (SELECT * FROM tile_sums WHERE band = 0) USING (layer, zoom, tile_col, tile_row)
WHERE layer IS NOT NULL
GROUP BY ALL
