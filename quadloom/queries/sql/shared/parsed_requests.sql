-- Each request once, with its status and, if it asks for a tile, its key.
SELECT request_id, requested_at, viewer_id, layer,
       CASE WHEN is_tile AND numbers[1] <= 30 THEN 'valid'
            WHEN is_tile THEN 'bad_zoom'
            WHEN path = '/tilelayout' THEN 'layout'
            ELSE 'unmatched'
       END AS status,
       CASE WHEN is_tile THEN numbers[1] END AS zoom,
       CASE WHEN is_tile THEN numbers[2] END AS tile_row,
       CASE WHEN is_tile THEN numbers[3] END AS tile_col
FROM (
    SELECT *,
           [try_cast(digits AS INT)
            FOR digits IN split(regexp_extract(path, '^/tms/([0-9]+/[0-9]+/[0-9]+)', 1), '/')]
               AS numbers,
           list_count(numbers) = 3 AS is_tile
    FROM (SELECT DISTINCT * FROM tile_requests)
)
