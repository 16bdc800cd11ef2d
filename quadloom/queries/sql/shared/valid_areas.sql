SELECT area_id, layer, zoom, extent.*
FROM query_areas
WHERE layer IS NOT NULL AND zoom BETWEEN 0 AND 30
  AND coalesce(
           isfinite(extent.xmin) AND isfinite(extent.xmax) AND extent.xmin < extent.xmax
           AND isfinite(extent.ymin) AND isfinite(extent.ymax) AND extent.ymin < extent.ymax,
           false)
