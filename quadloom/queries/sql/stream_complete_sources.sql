SELECT *
FROM (
    SELECT source_id, layer, count(*) AS chunks,
           min(decoded_at) AS first_decoded_at, max(decoded_at) AS last_decoded_at
    FROM chunk_shapes
    GROUP BY ALL
    HAVING sum(n_cols * n_rows) = max(source_cols::BIGINT * source_rows)
)
JOIN (
    SELECT source_id, count(v) AS n, coalesce(sum(v), 0) AS total
    FROM chunk_cells
    WHERE band = 0
    GROUP BY ALL
) USING (source_id)
