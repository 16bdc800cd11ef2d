"""Spatial windows within a zoom level, expressed as a tile key range or a map extent."""

from __future__ import annotations

import math
from typing import NamedTuple

from quadloom.schema import EDGE_TOLERANCE, HALF_WORLD_METRES


class KeyRange(NamedTuple):
    """An inclusive range of tile columns and rows."""

    col_min: int
    col_max: int
    row_min: int
    row_max: int

    def within(self, *bounds: int | None) -> KeyRange:
        """Clip this range to ``bounds``. A bound of ``None`` leaves that side unchanged."""
        sides = zip((max, min, max, min), self, bounds, strict=True)
        return KeyRange(
            *(
                value if bound is None else clamp(value, bound)
                for clamp, value, bound in sides
            )
        )

    def extent(self, zoom: int) -> Extent:
        tile_span = 2 * HALF_WORLD_METRES / 2**zoom
        xmin, xmax = (
            col * tile_span - HALF_WORLD_METRES
            for col in (self.col_min, self.col_max + 1)
        )
        ymax, ymin = (
            HALF_WORLD_METRES - row * tile_span
            for row in (self.row_min, self.row_max + 1)
        )
        return Extent(xmin, ymin, xmax, ymax)

    def sql(self) -> str:
        """Return a SQL predicate on the tile key that Spark can push down to the scan."""
        return (
            "tile_col BETWEEN {:d} AND {:d} AND tile_row BETWEEN {:d} AND {:d}".format(
                *self
            )
        )


class Extent(NamedTuple):
    """A bounding box in Web Mercator metres."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    def keys(self, zoom: int) -> KeyRange:
        """Return the covered key range. An extent ending on a tile edge excludes the next tile."""
        if not (
            all(map(math.isfinite, self))
            and self.xmin < self.xmax
            and self.ymin < self.ymax
        ):
            raise ValueError(f"{self} encloses no finite area")
        tile_span = 2 * HALF_WORLD_METRES / 2**zoom
        max_index = 2**zoom - 1

        def get_index_range(start: float, end: float) -> tuple[int, int]:
            first = math.floor((HALF_WORLD_METRES + start) / tile_span + EDGE_TOLERANCE)
            return first, max(
                first,
                math.ceil((HALF_WORLD_METRES + end) / tile_span - EDGE_TOLERANCE) - 1,
            )

        key_range = KeyRange(
            *get_index_range(self.xmin, self.xmax),
            *get_index_range(-self.ymax, -self.ymin),
        )
        return key_range.within(0, max_index, 0, max_index)
