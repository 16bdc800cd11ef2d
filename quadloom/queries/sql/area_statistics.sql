SELECT area_id, count(v) AS n, min(v) AS min_value, max(v) AS max_value,
       avg(v) AS mean, stddev_pop(v) AS stddev
FROM valid_areas
LEFT JOIN (SELECT * FROM area_cells WHERE is_inside) USING (area_id)
GROUP BY ALL
