WITH covering AS (
    SELECT *, unnest(range(col_min, col_max + 1))::INT AS tile_col
    FROM (
        SELECT *, unnest(range(row_min, row_max + 1))::INT AS tile_row
        FROM chunk_bounds
        WHERE zoom <= 18
    )
)
SELECT layer, zoom, count(*) AS tiles, sum(chunks)::BIGINT AS fragments,
       max(chunks) AS max_fragments
FROM (SELECT layer, zoom, tile_col, tile_row, count(*) AS chunks FROM covering GROUP BY ALL)
GROUP BY ALL
