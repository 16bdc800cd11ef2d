-- The coordinate systems on WGS 84, with the zone number of those that are UTM.
SELECT 'EPSG:' || range AS crs, CASE WHEN range > 32600 THEN range % 100 END AS utm_zone
FROM range(32761)
WHERE range IN (3857, 4326) OR range BETWEEN 32601 AND 32660 OR range BETWEEN 32701 AND 32760
