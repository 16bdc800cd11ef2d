SELECT layer, zoom, band,
       CASE WHEN hi = lo THEN 0 ELSE least(255, floor(256 * (v - lo) / (hi - lo))) END::INT AS bin,
       count(*) AS cells, min(v) AS min_value, max(v) AS max_value,
       count(*) / any_value(in_band) AS share
FROM tile_cells
JOIN (
    SELECT layer, zoom, band, min(v) AS lo, max(v) AS hi, count(v) AS in_band
    FROM tile_cells
    GROUP BY ALL
) USING (layer, zoom, band)
WHERE v IS NOT NULL
GROUP BY ALL
