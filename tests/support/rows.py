"""Helpers for converting between NumPy arrays and table rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quadloom.batches import parse_schema
from quadloom.operators.tiles import unpack_tiles
from quadloom.schema import CELL_TYPES, TILE_KEY
from quadloom.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 9, 23, 30)


def make_tile(cells, cell_type: str = "uint8") -> dict:
    """Build an array-form tile from (rows, cols) or (bands, rows, cols); None and NaN are nodata."""
    cells = np.array(cells, float, ndmin=3)
    bands = [
        [None if np.isnan(v) and i % 2 else v for i, v in enumerate(b.flat)]
        for b in cells
    ]
    return {
        "cols": cells.shape[2],
        "rows": cells.shape[1],
        "cell_type": cell_type,
        "bands": bands,
    }


def tile_row(
    layer: str, zoom: int, col: int, row: int, cells, cell_type: str = "uint8"
) -> dict:
    tile = None if cells is None else make_tile(cells, cell_type)
    return {
        "layer": layer,
        "zoom": zoom,
        "tile_col": col,
        "tile_row": row,
        "tile": tile,
    }


def make_extent(xmin: float, ymin: float, xmax: float, ymax: float) -> dict:
    return {"xmin": xmin, "ymin": ymin, "xmax": xmax, "ymax": ymax}


def make_chunk_rows(
    cells: np.ndarray,
    side: int,
    corner: tuple[float, float] = (1000.3, 2000.7),
    cell_size: float = 5.0,
    cell_type: str = "uint8",
    **overrides,
) -> list[dict]:
    """Split a (bands, rows, cols) image into chunk rows; ``overrides`` replaces column defaults."""
    (xmin, ymax), (_, rows, cols), chunks = corner, cells.shape, []
    for y in range(0, rows, side):
        for x in range(0, cols, side):
            x_end = min(x + side, cols)
            y_end = min(y + side, rows)
            bounds = xmin + x * cell_size, ymax - y_end * cell_size
            bounds += xmin + x_end * cell_size, ymax - y * cell_size
            chunk = {
                "source_id": 1,
                "layer": "plain",
                "chunk_col": x // side,
                "chunk_row": y // side,
                "x_off": x,
                "y_off": y,
                "source_cols": cols,
                "source_rows": rows,
                "crs": "EPSG:3857",
                "extent": make_extent(*bounds),
                "tile": make_tile(cells[:, y:y_end, x:x_end], cell_type),
                "decoded_at": START_TIME,
            }
            chunks.append(chunk | overrides)
    return chunks


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(parse_schema(SCHEMAS[table_name]))
    )


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), parse_schema(SCHEMAS[table_name])
    )


def write_tables(tables_dir: Path, **rows: list[dict]) -> str:
    """Write every table to ``tables_dir`` as Parquet; tables not given in ``rows`` are empty."""
    tables_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), tables_dir / f"{name}.parquet"
        )
    return str(tables_dir)


def read_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir, f"{table_name}.parquet")).to_pylist()


def tile_to_array(tile: dict | None, nodata: float | None = None) -> np.ndarray | None:
    """Convert an array-form tile to a (bands, rows, cols) array, or return None if malformed."""
    if not tile or min(tile["cols"] or 0, tile["rows"] or 0) < 1 or not tile["bands"]:
        return None
    if tile["cell_type"] not in (*CELL_TYPES, "color"):
        return None
    if any(len(band or []) != tile["cols"] * tile["rows"] for band in tile["bands"]):
        return None
    cells = np.array(tile["bands"], float).reshape(-1, tile["rows"], tile["cols"])
    return np.where(np.isfinite(cells) & (cells != nodata), cells, np.nan)


def read_valid_tiles(tables_dir: str) -> dict[tuple, np.ndarray]:
    """Return the cells of each valid tile in ``layer_tiles``, indexed by tile key."""
    rows = read_rows(tables_dir, "layer_tiles")
    tiles = {
        tuple(row[name] for name in TILE_KEY): tile_to_array(row["tile"])
        for row in rows
    }
    return {key: cells for key, cells in tiles.items() if cells is not None}


def layer_palettes(tables_dir: str) -> dict[str, dict[int, int]]:
    palettes = {}
    for row in read_rows(tables_dir, "layer_palettes"):
        palettes.setdefault(row["layer"], {})[row["value"]] = row["rgba"]
    return palettes


def collect_tiles(df: DataFrame, key_columns=TILE_KEY) -> dict[tuple, np.ndarray]:
    """Collect the tiles of ``df`` as arrays indexed by key, asserting that keys are unique."""
    rows = unpack_tiles(df.select(*key_columns, "tile")).toArrow().to_pylist()
    tiles = {
        tuple(row[name] for name in key_columns): tile_to_array(row["tile"])
        for row in rows
    }
    assert len(tiles) == len(rows)
    return tiles


def assert_tiles_equal(actual: dict, expected: dict) -> None:
    assert actual.keys() == expected.keys()
    for key, cells in expected.items():
        expected_cells = np.array(cells, float, ndmin=3)
        np.testing.assert_allclose(
            actual[key], expected_cells, 1e-9, 1e-6, err_msg=str(key), strict=True
        )
