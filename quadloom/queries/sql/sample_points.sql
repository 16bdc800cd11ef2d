WITH points AS (
    SELECT DISTINCT point_id, layer, lon, lat,
           isfinite(lon + lat) AND abs(lon) <= 180 AND abs(lat) <= 85 AS located
    FROM ground_points
),
on_sphere AS (
    SELECT *, 1 / 595.514447126e0 AS n, 2 * sqrt(n) / (1 + n) AS e,
           radians(lon - (6 * utm_zone - 183)) AS d,
           sinh(atanh(sin(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t,
           atan2(t, cos(d)) AS xi, atanh(sin(d) / sqrt(1 + t * t)) AS eta,
           0.9996e0 * 6378137 * (1 + n ** 2 / 4 + n ** 4 / 64) / (1 + n) AS radius,
           [n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
            13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
            61 * n ** 3 / 240 - 103 * n ** 4 / 140,
            49561 * n ** 4 / 161280] AS a
    FROM (SELECT * FROM points WHERE located)
    JOIN (SELECT DISTINCT layer, crs FROM chunk_shapes) USING (layer)
    JOIN standard_systems USING (crs)
),
projected AS (
    SELECT point_id, layer, crs,
           CASE crs
               WHEN 'EPSG:4326' THEN lon
               WHEN 'EPSG:3857' THEN 6378137 * radians(lon)
               ELSE 500000 + radius * (eta + list_sum(
                   [a[k] * cos(2 * k * xi) * sinh(2 * k * eta) FOR k IN [1, 2, 3, 4]]))
           END AS px,
           CASE crs
               WHEN 'EPSG:4326' THEN lat
               WHEN 'EPSG:3857' THEN 6378137 * ln(tan(pi() / 4 + radians(lat) / 2))
               ELSE if(crs > 'EPSG:32700', 1e7, 0) + radius * (xi + list_sum(
                   [a[k] * sin(2 * k * xi) * cosh(2 * k * eta) FOR k IN [1, 2, 3, 4]]))
           END AS py
    FROM on_sphere
),
hits AS (
    SELECT point_id, source_id, chunk_col, chunk_row,
           floor((px - xmin) / cell_width + 1e-6) AS x, floor((ymax - py) / cell_height + 1e-6) AS y
    FROM projected
    JOIN chunk_shapes USING (layer, crs)
),
samples AS (
    SELECT point_id, source_id, (x_off + x)::INT AS x, (y_off + y)::INT AS y,
           max(v) FILTER (band = 0) AS band_0, max(v) FILTER (band = 1) AS band_1,
           max(v) FILTER (band = 2) AS band_2, max(v) FILTER (band = 3) AS band_3
    FROM hits
    JOIN chunk_cells USING (source_id, chunk_col, chunk_row, x, y)
    GROUP BY ALL
)
SELECT point_id,
       CASE WHEN source_id IS NOT NULL THEN 'ok' WHEN located THEN 'no_value' ELSE 'unlocated' END
           AS status,
       source_id, x, y, band_0, band_1, band_2, band_3
FROM points
LEFT JOIN (SELECT * FROM samples WHERE band_0 IS NOT NULL) USING (point_id)
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY source_id) = 1
