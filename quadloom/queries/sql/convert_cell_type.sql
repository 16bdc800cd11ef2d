WITH converted AS (
    SELECT *, 'wrap' AS overflow, ((trunc(v) % 256 + 384) % 256 - 128)::BIGINT AS small
    FROM chunk_cells
    UNION ALL
    SELECT *, 'clamp', CASE WHEN v > 127 THEN 127 WHEN v < -128 THEN -128 ELSE trunc(v)::BIGINT END
    FROM chunk_cells
)
SELECT source_id, chunk_col, chunk_row, band, overflow,
       count(*) FILTER (trunc(v) NOT BETWEEN -128 AND 127) AS out_of_range, count(small) AS n,
       coalesce(sum(small), 0)::BIGINT AS total, coalesce(sum(small * pos), 0)::BIGINT AS weighted
FROM converted
GROUP BY ALL
