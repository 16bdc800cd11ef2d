WITH items AS (
    SELECT layer, zoom,
           format('<li>[Level]-{}:row({}-{}:),col({}-{})</li>',
                  zoom, row_min, row_max, col_min, col_max) AS item
    FROM layer_bounds
    WHERE zoom BETWEEN 15 AND 18
)
SELECT layer, coalesce(string_agg(item, '' ORDER BY zoom), '') AS html
FROM (SELECT DISTINCT layer FROM chunk_shapes WHERE crs = 'EPSG:3857')
LEFT JOIN items USING (layer)
GROUP BY ALL
