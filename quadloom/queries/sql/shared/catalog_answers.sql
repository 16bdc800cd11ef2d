SELECT request_id,
       CASE WHEN status <> 'valid' THEN 'invalid' WHEN width IS NULL THEN 'missing' ELSE 'ok' END
           AS status,
       width, color_sum, weighted
FROM parsed_requests
LEFT JOIN tile_images USING (layer, zoom, tile_col, tile_row)
