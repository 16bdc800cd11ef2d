SELECT source_id, chunk_col, chunk_row, band, count(*) FILTER (original = 0) AS masked,
       count(v) AS n, coalesce(sum(v), 0) AS total, coalesce(sum(v * pos), 0) AS weighted
FROM (SELECT * REPLACE (nullif(v, 0) AS v), v AS original FROM chunk_cells)
GROUP BY ALL
