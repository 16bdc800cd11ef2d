-- What each readable metadata attribute declares.
SELECT layer, zoom, fields ->> 'crs' AS crs, fields ->> 'cell_type' AS declared_cell_type,
       (fields ->> 'tile_size')::INT AS declared_tile_size,
       (fields ->> 'col_min')::BIGINT AS col_min, (fields ->> 'col_max')::BIGINT AS col_max,
       (fields ->> 'row_min')::BIGINT AS row_min, (fields ->> 'row_max')::BIGINT AS row_max
FROM readable_attributes
WHERE name = 'metadata' AND fields IS NOT NULL
