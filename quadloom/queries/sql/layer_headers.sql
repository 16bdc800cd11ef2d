SELECT layer, zoom,
       CASE WHEN name IS NULL THEN 'absent' WHEN fields IS NULL THEN 'unreadable' ELSE 'ok' END
           AS status,
       fields ->> 'format' AS format, fields ->> 'key_type' AS key_type,
       fields ->> 'value_type' AS value_type, fields ->> 'path' AS path
FROM (SELECT DISTINCT layer, zoom FROM catalog_attributes)
LEFT JOIN (SELECT * FROM readable_attributes WHERE name = 'header') USING (layer, zoom)
