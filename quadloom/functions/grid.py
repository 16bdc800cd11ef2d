"""The Web Mercator tile grid as built-in column expressions.

Zoom z has 2^z by 2^z tiles, with column 0 in the west and row 0 in the north.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quadloom.schema import EDGE_TOLERANCE, HALF_WORLD_METRES, MAX_ZOOM, TILE_SIZE

# A column, the name of one, or a constant.
Operand = Column | str | int | float

# SQL over the columns ``zoom`` and ``extent``: the side of a tile, and how far each edge lies from
# the grid's north-west corner, all in projected metres.
TILE_SPAN_SQL = f"({2 * HALF_WORLD_METRES}D / pow(2, zoom))"
EDGE_OFFSETS_SQL = {
    "west": f"(extent.xmin + {HALF_WORLD_METRES}D)",
    "north": f"({HALF_WORLD_METRES}D - extent.ymax)",
    "east": f"(extent.xmax + {HALF_WORLD_METRES}D)",
    "south": f"({HALF_WORLD_METRES}D - extent.ymin)",
}


def as_column(operand: Operand) -> Column:
    if isinstance(operand, Column):
        return operand
    return F.col(operand) if isinstance(operand, str) else F.lit(operand)


def check_zoom_range(min_zoom: int, max_zoom: int) -> None:
    """Raise ``ValueError`` for a reversed range or one that leaves the grid's zooms."""
    if not 0 <= min_zoom <= max_zoom <= MAX_ZOOM:
        raise ValueError(
            f"zooms must rise within 0 to {MAX_ZOOM}, got {min_zoom} to {max_zoom}"
        )


def tiles_per_side(zoom: Operand) -> Column:
    """The number of tile columns, and of tile rows, at a zoom; null outside 0 to 30."""
    zoom = as_column(zoom)
    return F.when(
        zoom.between(0, MAX_ZOOM), F.call_function("shiftleft", F.lit(1), zoom)
    )


def tile_span(zoom: Operand) -> Column:
    """The side of a tile in projected metres."""
    return 2 * HALF_WORLD_METRES / tiles_per_side(zoom)


def zoom_layout(zoom: Operand, tile_size: int = TILE_SIZE) -> Column:
    """A zoom's ``layout_cols`` and ``layout_rows`` in tiles and its ``cell_size`` in metres."""
    across = tiles_per_side(zoom)
    cell_size = (tile_span(zoom) / tile_size).alias("cell_size")
    return F.struct(across.alias("layout_cols"), across.alias("layout_rows"), cell_size)


def in_grid(zoom: Operand, col: Operand, row: Operand) -> Column:
    """Whether the grid has a tile with this key."""
    last = F.coalesce(tiles_per_side(zoom), F.lit(0)) - 1
    return as_column(col).between(0, last) & as_column(row).between(0, last)


def key_to_extent(zoom: Operand, col: Operand, row: Operand) -> Column:
    """The ground extent of a tile. Neighbours share their edge exactly."""
    span = tile_span(zoom)
    col = as_column(col).cast("double")
    row = as_column(row).cast("double")
    return F.struct(
        (col * span - HALF_WORLD_METRES).alias("xmin"),
        (HALF_WORLD_METRES - (row + 1) * span).alias("ymin"),
        ((col + 1) * span - HALF_WORLD_METRES).alias("xmax"),
        (HALF_WORLD_METRES - row * span).alias("ymax"),
    )


def extent_to_keys(extent: Column | str, zoom: Operand) -> Column:
    """Inclusive ``col_min``, ``col_max``, ``row_min`` and ``row_max`` of the tiles under an extent.

    The result is null if the extent misses the grid. An extent that ends on a tile edge, give or
    take float error, does not reach the next tile.
    """
    extent = as_column(extent)
    span = tile_span(zoom)
    last_key = tiles_per_side(zoom) - 1

    def key_range(near: Column, far: Column) -> tuple[Column, Column]:
        first = F.floor(near / span + EDGE_TOLERANCE)
        last = F.greatest(
            first, F.ceil(F.greatest(far / span - EDGE_TOLERANCE, F.lit(0))) - 1
        )
        return F.greatest(first, F.lit(0)), F.least(last, last_key)

    col_min, col_max = key_range(
        extent["xmin"] + HALF_WORLD_METRES, extent["xmax"] + HALF_WORLD_METRES
    )
    row_min, row_max = key_range(
        HALF_WORLD_METRES - extent["ymax"], HALF_WORLD_METRES - extent["ymin"]
    )
    fields = "struct<col_min:int,col_max:int,row_min:int,row_max:int>"
    covers_any = (
        extent.isNotNull()
        & span.isNotNull()
        & (col_min <= col_max)
        & (row_min <= row_max)
    )
    return F.when(covers_any, F.struct(col_min, col_max, row_min, row_max).cast(fields))


def key_count(bounds: Column | str) -> Column:
    """The number of keys within the bounds that ``extent_to_keys`` gives."""
    bounds = as_column(bounds)
    cols = (bounds["col_max"] - bounds["col_min"] + 1).cast("long")
    return cols * (bounds["row_max"] - bounds["row_min"] + 1)


def within_bounds(bounds: Column | str, col: Operand, row: Operand) -> Column:
    """Whether a column and row lie within inclusive key bounds."""
    bounds = as_column(bounds)
    in_cols = as_column(col).between(bounds["col_min"], bounds["col_max"])
    return in_cols & as_column(row).between(bounds["row_min"], bounds["row_max"])


def zoom_for_resolution(
    cell_size: Operand, threshold: float = 0.1, tile_size: Operand = TILE_SIZE
) -> Column:
    """The zoom for imagery whose cells are ``cell_size`` projected metres wide.

    Imagery stays at a zoom until it is finer by more than ``threshold`` of the step to the next.
    """
    cell_size, tile_size = F.nanvl(as_column(cell_size), F.lit(0.0)), as_column(
        tile_size
    )
    too_coarse = F.filter(
        F.sequence(F.lit(0), F.lit(MAX_ZOOM - 1)),
        lambda zoom: (1 - threshold / 2) * (tile_span(zoom) / tile_size) > cell_size,
    )
    return F.when(cell_size.isNotNull(), F.size(too_coarse))


def zorder_key(col: Operand, row: Operand) -> Column:
    """Morton's sort key, which keeps nearby tiles together: column bits even, row bits odd."""

    def spread_bits(number: Operand) -> Column:
        # Binary digits read as base 4 land on every other bit.
        return F.conv(F.bin(as_column(number)), 4, 10).try_cast("long")

    return spread_bits(col).bitwiseOR(F.shiftleft(spread_bits(row), 1))


def union_extent(extent: Column | str = "extent") -> Column:
    """Aggregate: the smallest extent around the group's extents."""
    extent = as_column(extent)
    edges = {"xmin": F.min, "ymin": F.min, "xmax": F.max, "ymax": F.max}
    return F.struct(
        *(outermost(extent[edge]).alias(edge) for edge, outermost in edges.items())
    )
