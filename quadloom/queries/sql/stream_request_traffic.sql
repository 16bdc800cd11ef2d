SELECT date_trunc('hour', requested_at) AS hour_start, layer, zoom,
       count(*) AS requests, count(*) FILTER (size IS NULL) AS misses
FROM valid_requests
LEFT JOIN tile_shapes USING (layer, zoom, tile_col, tile_row)
WHERE layer IS NOT NULL AND requested_at IS NOT NULL
GROUP BY ALL
