SELECT area_id, tile_col, tile_row, count(*) FILTER (is_inside) AS inside,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM (SELECT * REPLACE (CASE WHEN is_inside THEN v END AS v) FROM area_cells)
GROUP BY ALL
