WITH shares AS (
    SELECT DISTINCT layer, zoom, v, cume_dist() OVER (PARTITION BY layer, zoom ORDER BY v) AS share
    FROM tile_cells
    WHERE band = 0 AND v IS NOT NULL
),
breaks AS (
    SELECT layer, zoom, k, min(v) AS break_value
    FROM (SELECT *, unnest(range(1, 17)) AS k FROM shares)
    WHERE share >= k / 16
    GROUP BY ALL
),
stops AS (
    SELECT layer, zoom, v, min(k) AS stop, (255 - 17 * (min(k) - 1)) * 16843008 + 255 AS color
    FROM shares
    JOIN breaks USING (layer, zoom)
    WHERE break_value >= v
    GROUP BY ALL
)
SELECT layer, zoom, tile_col, tile_row, count(v) AS n, count(DISTINCT stop)::INT AS stops_used,
       coalesce(sum(color), 0)::BIGINT AS color_sum,
       coalesce(sum(color * pos), 0)::DOUBLE AS weighted
FROM tile_cells
LEFT JOIN stops USING (layer, zoom, v)
WHERE band = 0
GROUP BY ALL
