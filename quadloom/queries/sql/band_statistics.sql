SELECT source_id, band, count(v) AS n, count(*) - count(v) AS n_missing,
       min(v) AS min_value, max(v) AS max_value, avg(v) AS mean, stddev_pop(v) AS stddev
FROM chunk_cells
GROUP BY ALL
