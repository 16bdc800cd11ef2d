"""Store layers as cloud-optimised GeoTIFFs, which other tools can read without Spark.

Each file holds one ``min_zoom`` tile as its smallest overview, plus all its descendants, with
``max_zoom`` as the full-resolution image. A tile's key therefore determines its file and block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadloom import storage
from quadloom.batches import Row, parse_schema, map_groups
from quadloom.formats.tiff_writer import encode_tiff
from quadloom.functions.grid import check_zoom_range
from quadloom.operators.tiles import drop_empty_tiles
from quadloom.raster.sampling import Grid
from quadloom.raster.tile import Tile
from quadloom.schema import PACKED_TILE_SCHEMA, TILE_KEY, TILE_KEY_SCHEMA
from quadloom.session import qualify_path
from quadloom.sources.geotiff import open_tiff
from quadloom.sources.outputs import safe_join_path, publish, write_files

# Each file is built by a single task, so its full-resolution image is limited to 16 by 16 tiles.
MAX_OVERVIEWS = 4


@dataclass(frozen=True)
class GeoTiffLayers:
    """Stores band 0 of tiles from ``min_zoom`` to ``max_zoom`` as GeoTIFFs under ``folder``."""

    folder: str
    min_zoom: int
    max_zoom: int

    def __post_init__(self):
        check_zoom_range(self.min_zoom, self.max_zoom)
        if self.max_zoom - self.min_zoom > MAX_OVERVIEWS:
            raise ValueError(f"a file can have at most {MAX_OVERVIEWS} overviews")

    def path(self) -> Column:
        """Return the relative file path for each row's layer and key."""
        file_col, file_row = (
            f"tile_{axis} >> (zoom - {self.min_zoom})" for axis in ("col", "row")
        )
        return F.expr(
            f"concat(url_encode(layer), '/{self.min_zoom}-', {file_col}, '-', {file_row}, '.tif')"
        )

    def write(self, tiles_df: DataFrame) -> DataFrame:
        """Write a pyramid's non-empty tiles and return their keys, published as ``_index``."""

        def encode_file(group_key: Row, rows: Iterator[Row]) -> Iterator[Row]:
            images = [{} for _ in range(self.max_zoom - self.min_zoom + 1)]
            keys = []
            for row in rows:
                tiles_per_side = 1 << (row["zoom"] - self.min_zoom)
                (file_col, x), (file_row, y) = divmod(
                    row["tile_col"], tiles_per_side
                ), divmod(row["tile_row"], tiles_per_side)
                images[self.max_zoom - row["zoom"]][x, y] = row["tile"]
                keys.append(tuple(row[name] for name in TILE_KEY))
            tile_size = row["tile"].cols
            grid = Grid.for_zoom(self.max_zoom, tile_size)
            file_span = grid.cell_size * (tile_size << (len(images) - 1))
            top_left = (
                grid.xmin + file_col * file_span,
                grid.ymax - file_row * file_span,
            )
            content = encode_tiff(images, tile_size, *top_left, grid.cell_size)
            yield group_key | {"keys": keys, "content": content}

        in_range_df = self._in_range(
            drop_empty_tiles(tiles_df).select(*TILE_KEY, "tile")
        )
        schema = parse_schema(
            f"path string, keys array<struct<{TILE_KEY_SCHEMA}>>, content binary"
        )
        files_df = write_files(
            map_groups(in_range_df, ["path"], encode_file, schema), self.folder
        )
        return publish(
            files_df.selectExpr("inline(keys)"),
            storage.join_path(self.folder, "_index"),
        )

    def read(self, keys_df: DataFrame) -> DataFrame:
        """Look up the ``tile`` and ``path`` for unique keys, skipping missing or empty tiles.

        Each file is opened once, and only its image directories and the requested blocks are read.
        """
        base_path = qualify_path(keys_df.sparkSession, self.folder)

        def decode_tiles(group_key: Row, rows: Iterator[Row]) -> Iterator[Row]:
            location = safe_join_path(base_path, group_key["path"])
            if not storage.exists(location):
                return
            with open_tiff(location, read_ahead=0) as tiff:
                for row in rows:
                    image = tiff.images[self.max_zoom - row["zoom"]]
                    tile_size = image.block_cols
                    x, y = (
                        row["tile_col"] * tile_size % image.cols,
                        row["tile_row"] * tile_size % image.rows,
                    )
                    cells = tiff.read_window(
                        image, [0], x, y, x + tile_size, y + tile_size
                    )
                    tile = Tile.of(cells, "float64")
                    if tile.has_values():
                        yield row | {"tile": tile}

        schema = parse_schema(
            f"{TILE_KEY_SCHEMA}, path string, tile {PACKED_TILE_SCHEMA}"
        )
        return map_groups(
            self._in_range(keys_df.select(TILE_KEY)), ["path"], decode_tiles, schema
        )

    def _in_range(self, df: DataFrame) -> DataFrame:
        in_range_df = df.filter(F.col("zoom").between(self.min_zoom, self.max_zoom))
        return in_range_df.withColumn("path", self.path())
