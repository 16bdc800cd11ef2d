WITH footprints AS (
    SELECT source_id, layer, crs,
           min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax
    FROM chunk_shapes
    GROUP BY ALL
)
SELECT a.source_id AS source_a, b.source_id AS source_b, layer, crs,
       (least(a.xmax, b.xmax) - greatest(a.xmin, b.xmin))
           * (least(a.ymax, b.ymax) - greatest(a.ymin, b.ymin)) AS overlap_area,
       overlap_area / ((a.xmax - a.xmin) * (a.ymax - a.ymin)) AS share_a,
       overlap_area / ((b.xmax - b.xmin) * (b.ymax - b.ymin)) AS share_b
FROM footprints AS a
JOIN footprints AS b USING (layer, crs)
WHERE a.source_id < b.source_id
  AND a.xmin < b.xmax AND b.xmin < a.xmax AND a.ymin < b.ymax AND b.ymin < a.ymax
