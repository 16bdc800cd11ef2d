SELECT layer, zoom, name,
       row_number() OVER (PARTITION BY layer, zoom ORDER BY name)::INT AS ordinal,
       value, fields IS NOT NULL AS readable
FROM readable_attributes
