"""Ingest settings, specified globally or as a table with one row per layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadloom.functions.grid import check_zoom_range
from quadloom.operators.tiling import validate_resample_method
from quadloom.raster.projections import Projection
from quadloom.schema import CELL_TYPES, MAX_ZOOM, RESAMPLE_METHODS, TILE_SIZE

MAX_TILE_SIZE = 1024


@dataclass(frozen=True)
class IngestSettings:
    """Configuration for converting files to tiles. Invalid settings raise ``ValueError``.

    Attributes:
        nodata: A value treated as missing, in addition to each file's own nodata value.
        resample: ``bilinear`` for continuous data and photographs, ``nearest`` for categorical data.
        tile_size: Tile width and height in cells. Must be even.
        pyramid: Whether to build the zoom levels below ``max_zoom``.
        max_zoom: The maximum zoom, or None to infer it from each layer's highest-resolution file.
        cell_type: The stored cell type, or None to infer it from the files.
        all_bands: Whether to keep every band rather than only band 0.
        threshold: Tolerance when inferring the zoom, as the fraction of the step to the next zoom
            by which a file's resolution may exceed a level and still be assigned to it.
        projections: Coordinate systems to accept in addition to the standard ones, keyed by name,
            for example from ``BUILT_IN_CRS`` or ``read_crs_definitions``.
    """

    nodata: float | None = 0.0
    resample: str = "bilinear"
    tile_size: int = TILE_SIZE
    pyramid: bool = True
    max_zoom: int | None = 15
    cell_type: str | None = "int8"
    all_bands: bool = False
    threshold: float = 0.1
    projections: Mapping[str, Projection] = field(default_factory=dict)

    def __post_init__(self):
        validate_resample_method(self.resample)
        check_zoom_range(0, self.max_zoom or 0)
        if self.tile_size not in range(2, MAX_TILE_SIZE + 1, 2):
            raise ValueError(
                f"the tile size must be even, 2 to {MAX_TILE_SIZE}: {self.tile_size}"
            )
        if self.cell_type not in (None, *CELL_TYPES):
            raise ValueError(
                f"the cell type must be one of {CELL_TYPES}, got {self.cell_type!r}"
            )


DEFAULT_SETTINGS = IngestSettings()


def validate_settings(settings: DataFrame) -> DataFrame:
    """Normalize a hand-written settings table, fill nulls with defaults and add a ``valid`` flag."""
    normalized = settings.withColumns(
        {name: F.lower(F.trim(name)) for name in ("resample", "cell_type")}
    )
    names = ("nodata", "resample", "tile_size", "pyramid", "max_zoom", "cell_type")
    filled_cols = (
        F.coalesce(name, F.lit(getattr(DEFAULT_SETTINGS, name))).alias(name)
        for name in names
    )
    valid_expr = f"""resample IN {RESAMPLE_METHODS} AND cell_type IN {CELL_TYPES}
        AND tile_size BETWEEN 2 AND {MAX_TILE_SIZE} AND tile_size % 2 = 0
        AND max_zoom BETWEEN 0 AND {MAX_ZOOM}"""
    return normalized.select("layer", *filled_cols).withColumn(
        "valid", F.expr(valid_expr)
    )
