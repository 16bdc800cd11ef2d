SELECT request_id, layer, status, zoom, tile_row, tile_col FROM parsed_requests
