-- Per updated key: its last update, and the last one that discards what came before.
SELECT layer, zoom, tile_col, tile_row, count(*) AS updates,
       arg_max(update_id, turn) AS last_update_id, arg_max(kind, turn) AS last_kind,
       coalesce(max(turn) FILTER (kind <> 'patch'), 0) AS fresh_turn
FROM valid_updates
GROUP BY ALL
