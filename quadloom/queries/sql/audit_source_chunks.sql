SELECT source_id, count(*) AS chunks, sum(copies - 1)::BIGINT AS repeats,
       count(*) FILTER (NOT sound) AS not_sound,
       coalesce(sum(tile.cols::BIGINT * tile.rows) FILTER (sound), 0)::BIGINT AS cells_present,
       max(source_cols::BIGINT * source_rows) AS cells_expected,
       CASE WHEN not_sound = chunks THEN 'unusable'
            WHEN count(standard_systems.crs) FILTER (sound) = 0 THEN 'unknown_crs'
            WHEN cells_present < cells_expected THEN 'incomplete'
            ELSE 'ok'
       END AS status
FROM screened_chunks
LEFT JOIN standard_systems USING (crs)
GROUP BY source_id
