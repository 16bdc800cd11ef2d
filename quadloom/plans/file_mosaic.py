"""Convert GeoTIFF files to tiles at a layer's maximum zoom in a single shuffle.

Each task reads a file window with a one-cell halo, so interpolation needs no data exchange between
tasks. It samples directly onto the target grid, so reprojecting and tiling interpolate each cell
only once. Files are not decoded up front to check for corruption. Instead, the fragments are
materialized, and those from the few corrupt files are excluded from the merge.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.batches import Row, parse_schema
from quadloom.functions.crs import mercator_cell_size
from quadloom.functions.grid import zoom_for_resolution
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.merge import cut_fragments, merge_fragments
from quadloom.operators.tiling import TILES_PER_PART
from quadloom.plans.settings import IngestSettings
from quadloom.raster.fragment import Fragment
from quadloom.raster.projections import BUILT_IN_CRS, Geographic, Projection
from quadloom.raster.sampling import Grid, Patch
from quadloom.raster.tile import Tile, mask_missing
from quadloom.schema import HALF_WORLD_METRES, INTEGER_TYPES, TILE_KEY, TILE_KEY_SCHEMA
from quadloom.session import materialize, repartition_by_keys
from quadloom.sources import geotiff
from quadloom.sources.outputs import publish

TARGET_SCHEMA = "struct<nodata:double,resample:string,tile_size:int,zoom:int,cell_type:string,bands:int>"

# Maximum cells cast to float64 at a time, since a file with one compressed strip is a single window.
_MAX_PATCH_CELLS = 1 << 23


@dataclass(frozen=True)
class FileTilingResult:
    """Materialized ``fragments`` ranked by ``file_id``, and ``unusable`` files with rejection reasons."""

    fragments: DataFrame
    unusable: DataFrame

    def mosaic(self, quarantine_path: str) -> DataFrame:
        """Quarantine unusable files and return the non-empty tiles, rounded but without overflow wrapping."""
        publish(self.unusable, quarantine_path)
        return merge_fragments(self.fragments, TILE_KEY, self.fragments).select(
            *TILE_KEY, "tile"
        )


def tile_files(files: DataFrame, settings: IngestSettings | None) -> FileTilingResult:
    """Tile a file table using ``settings`` or, if None, the columns from ``add_target_level``.

    When a layer's zoom, cell type or band count is inferred from its files, their pixels are
    validated first so that a corrupt file cannot affect the inference.
    """
    projections = dict(settings.projections) if settings else {}
    validated = geotiff.validate_headers(files, projections)
    if settings and (
        settings.all_bands or None in (settings.max_zoom, settings.cell_type)
    ):
        validated = geotiff.check_pixels(validated)
    else:
        validated = materialize(validated)
    valid_files = validated.filter("status = 'ok'")
    if settings:
        valid_files = add_target_level(valid_files, settings)
    fragments = materialize(
        _windows_to_fragments(valid_files, BUILT_IN_CRS | projections)
    )
    corrupt_file_ids = broadcast_if_small(
        fragments.filter("zoom IS NULL").select("file_id")
    )
    valid_fragments = fragments.join(corrupt_file_ids, "file_id", "left_anti").drop(
        "file_id"
    )
    return FileTilingResult(
        valid_fragments, geotiff.get_unusable_files(validated, corrupt_file_ids)
    )


def add_target_level(files: DataFrame, settings: IngestSettings) -> DataFrame:
    """Add each file's ``target`` level and the cell type used for rounding, ``rounded_as``.

    Unspecified settings are inferred per layer, so all tiles in a layer have the same format.
    """
    configured = {
        "zoom": settings.max_zoom,
        "common_type": settings.cell_type,
        "bands": None if settings.all_bands else 1,
    }
    if None in configured.values():
        files = files.join(
            broadcast_if_small(_infer_layer_formats(files, settings)), "layer"
        )
    literal_cols = map(F.lit, (settings.nodata, settings.resample, settings.tile_size))
    format_cols = (
        F.col(name) if value is None else F.lit(value)
        for name, value in configured.items()
    )
    rounded_as = F.coalesce(F.lit(settings.cell_type), "cell_type")
    target = F.struct(*literal_cols, *format_cols).cast(TARGET_SCHEMA)
    return files.withColumns({"target": target, "rounded_as": rounded_as}).drop(
        *configured
    )


def _windows_to_fragments(
    files: DataFrame, crs_registry: Mapping[str, Projection]
) -> DataFrame:
    """Return the files' target tile fragments, plus a row with a null key for each corrupt window.

    Fragments keep their ``file_id`` if another task could still find the file to be corrupt. All
    others are merged within the task as usual.
    """

    def sample_window(row: Row):
        target, file_id = row["target"], row["file_id"]
        grid = Grid.for_zoom(target["zoom"], target["tile_size"])
        bands = list(range(min(row["band_count"], target["bands"])))
        samples = geotiff.read_and_validate_window(
            row, bands, _get_buffered_box(row), row["part"] == 0
        )
        if samples is None:
            yield (None, None, None, None, file_id), Fragment(
                Tile.blank(1, 1, row["cell_type"])
            )
            return
        unverified_file_id = file_id if row["windows"] * row["parts"] > 1 else None
        for patch in _split_into_patches(row, samples, crs_registry[row["crs"]]):
            for *coords, tile in patch.tiles(
                grid, target["resample"], row["part"], row["parts"]
            ):
                tile = tile.with_cells(tile.rounded().cells, target["cell_type"])
                yield (
                    row["layer"],
                    target["zoom"],
                    *coords,
                    unverified_file_id,
                ), Fragment(tile, [(file_id,)])

    # Salt windows that are much coarser than their target to spread the work across tasks.
    is_geographic = F.col("crs").isin(
        [crs for crs in crs_registry if crs_registry[crs] == Geographic()]
    )
    window_area = F.expr(
        "(box.east - box.west) * cell_width * (box.south - box.north) * cell_height"
    )
    world_area = F.when(is_geographic, 360.0**2).otherwise((2 * HALF_WORLD_METRES) ** 2)
    world_fraction = F.least(window_area / world_area, F.lit(1))
    num_parts = F.floor(world_fraction * F.pow(4, "target.zoom") / TILES_PER_PART)
    windows = geotiff.explode_windows(files).withColumn(
        "parts", F.greatest(num_parts, F.lit(1))
    )
    patch_rows_expr = (
        f"greatest({_MAX_PATCH_CELLS} div (box.east - box.west), 1) AS patch_rows"
    )
    salted = windows.selectExpr(
        "*", patch_rows_expr, "explode(sequence(0, parts - 1)) AS part"
    )
    repartitioned = repartition_by_keys(salted, "file_id", "box", "part")
    return cut_fragments(
        repartitioned, sample_window, parse_schema(f"{TILE_KEY_SCHEMA}, file_id bigint")
    )


def _infer_layer_formats(files: DataFrame, settings: IngestSettings) -> DataFrame:
    """Infer each layer's zoom (from its finest resolution), common cell type and maximum band count."""
    cell_size = mercator_cell_size("crs", "extent", "n_cols", settings.projections)
    with_cell_size = files.withColumn("cell_size", cell_size)
    common_type_expr = f"""CASE WHEN min(cell_type) = max(cell_type) THEN min(cell_type)
        WHEN bool_and(cell_type IN {INTEGER_TYPES}) THEN 'int32' ELSE 'float64' END"""
    layers = with_cell_size.groupBy("layer").agg(
        F.min("cell_size").alias("finest"),
        F.expr(common_type_expr).alias("common_type"),
        F.max("band_count").alias("bands"),
    )
    zoom = zoom_for_resolution("finest", settings.threshold, settings.tile_size)
    return layers.withColumn("zoom", zoom).drop("finest")


def _get_buffered_box(row: Row) -> tuple[int, int, int, int]:
    west, north, east, south = row["box"].values()
    south_east = min(east + 1, row["n_cols"]), min(south + 1, row["n_rows"])
    return max(west - 1, 0), max(north - 1, 0), *south_east


def _split_into_patches(
    row: Row, samples: np.ndarray, projection: Projection
) -> Iterator[Patch]:
    """Split a window's ``samples``, which include its halo, into patches of whole rows."""
    west, north, east, south = row["box"].values()
    (x, y, *_), target = _get_buffered_box(row), row["target"]
    georeference = (
        row["extent"]["xmin"],
        row["extent"]["ymax"],
        row["cell_width"],
        row["cell_height"],
    )
    for top in range(north, south, row["patch_rows"]):
        start = max(top - 1, y)
        end = min(top + row["patch_rows"], south) + 1
        cells = mask_missing(samples[:, start - y : end - y], row["nodata"])
        if target["nodata"] is not None:
            cells = np.where(cells == target["nodata"], np.nan, cells)
        if num_missing_bands := target["bands"] - len(cells):
            cells = np.concatenate(
                [cells, np.full((num_missing_bands, *cells.shape[1:]), np.nan)]
            )
        image = Tile(row["n_cols"], row["n_rows"], row["rounded_as"], cells, x, start)
        padded = image.read(west - 1, top - 1, east + 1, end)
        yield Patch(
            padded, image.cell_type, projection, *georeference, halo=1, x=west, y=top
        )
