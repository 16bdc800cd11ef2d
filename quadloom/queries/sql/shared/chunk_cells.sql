-- Every cell of the sound chunks; v is null where it is missing.
SELECT * EXCLUDE (cell), (pos - 1) % n_cols AS x, (pos - 1) // n_cols AS y,
       CASE WHEN isfinite(cell) AND cell IS DISTINCT FROM nodata THEN cell END AS v
FROM (
    SELECT * EXCLUDE (cells), generate_subscripts(cells, 1) AS pos, unnest(cells) AS cell
    FROM (
        SELECT source_id, chunk_col, chunk_row, x_off, y_off, nodata,
               tile.cols AS n_cols, tile.cell_type AS cell_type, len(tile.bands) AS band_count,
               (generate_subscripts(tile.bands, 1) - 1)::INT AS band, unnest(tile.bands) AS cells
        FROM sound_chunks
    )
)
