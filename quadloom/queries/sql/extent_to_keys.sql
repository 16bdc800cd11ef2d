SELECT area_id,
       CASE WHEN col_min IS NOT NULL THEN 'ok'
            WHEN area_id IN (SELECT area_id FROM valid_areas) THEN 'outside'
            ELSE 'invalid'
       END AS status,
       col_min, col_max, row_min, row_max,
       coalesce((col_max - col_min + 1)::BIGINT * (row_max - row_min + 1), 0) AS n_keys
FROM query_areas
LEFT JOIN area_bounds USING (area_id)
