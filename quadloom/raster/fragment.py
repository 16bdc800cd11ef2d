"""Ranked tile fragments with an associative and commutative merge."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from quadloom.raster.tile import Tile

Rank = tuple[int, ...]


class ChunkPlacement(NamedTuple):
    """CRS and extent of a computed chunk, and the dimensions of its source image."""

    crs: str | None
    source_cols: int
    source_rows: int
    extent: tuple[float, float, float, float]


@dataclass(slots=True, eq=False)
class Fragment:
    """A partial tile with a merge rank per cell; the lowest rank takes precedence.

    ``ranks`` is sorted, and ``owners`` holds each cell's index into it, or is None if all cells
    have the first rank. Cells ranked after ``floor`` are discarded even where this fragment has
    no value, which lets a whole tile overwrite an older one. A fragment with a floor and no
    ``tile`` is a tombstone. ``place`` georeferences chunks, whose keys do not give their location.
    """

    tile: Tile | None
    ranks: Sequence[Rank] = ((0,),)
    owners: np.ndarray | None = None
    floor: Rank | None = None
    place: ChunkPlacement | None = None

    @property
    def weight(self) -> int:
        """Estimated memory footprint in bytes."""
        return 1024 + (0 if self.tile is None else 12 * self.tile.cells.size)

    def origin(self) -> dict:
        """Serialize the cell ranks to a ``schema.ORIGIN_SCHEMA`` struct."""
        owners = None
        if self.owners is not None:
            rank_indexes = self.owners[~np.isnan(self.tile.cells)].astype(
                _get_index_dtype(self.ranks)
            )
            owners = zlib.compress(rank_indexes.tobytes(), 1)
        return {"ranks": self.ranks, "floor": self.floor, "owners": owners}

    @classmethod
    def restore(
        cls, tile: Tile | None, origin: dict, placement: dict | None = None
    ) -> Fragment:
        """Rebuild a fragment from its tile and the output of ``origin()``."""
        ranks = [tuple(rank) for rank in origin["ranks"]]
        owners = None
        if origin["owners"] is not None:
            owners = np.zeros(tile.cells.shape, np.int32)
            rank_indexes = np.frombuffer(
                zlib.decompress(origin["owners"]), _get_index_dtype(ranks)
            )
            owners[~np.isnan(tile.cells)] = rank_indexes
        floor = None if origin["floor"] is None else tuple(map(int, origin["floor"]))
        chunk_placement = placement and ChunkPlacement(
            **placement | {"extent": tuple(placement["extent"].values())}
        )
        return cls(tile, ranks, owners, floor, chunk_placement)


def combine_fragments(fragments: Sequence[Fragment]) -> Fragment:
    """Merge any number of fragments of one tile into a fragment no larger than that tile."""
    if len(fragments) == 1:
        return fragments[0]
    top_ranked = min(fragments, key=lambda fragment: fragment.ranks[0])
    if top_ranked.floor == top_ranked.ranks[0]:
        return top_ranked
    floor = min(
        (fragment.floor for fragment in fragments if fragment.floor), default=None
    )
    placements = [fragment.place for fragment in fragments if fragment.place]
    placement = min(
        placements,
        key=lambda candidate: (candidate[0] is None, candidate),
        default=None,
    )
    ranks = sorted({rank for fragment in fragments for rank in fragment.ranks})
    if floor:
        ranks = [rank for rank in ranks if rank <= floor]
    rank_to_index = {rank: index for index, rank in enumerate(ranks)}
    sentinel_index = len(ranks)

    band_count = max(
        fragment.tile.band_count for fragment in fragments if fragment.tile
    )
    non_empty = [
        fragment for fragment in fragments if fragment.tile and fragment.tile.cells.size
    ]
    wests, norths, easts, souths = zip(
        *([fragment.tile.box for fragment in non_empty] or [(0, 0, 0, 0)])
    )
    x, y = min(wests), min(norths)
    cells = np.full((band_count, max(souths) - y, max(easts) - x), np.nan)
    owners = np.full(cells.shape, sentinel_index, np.int32)
    for fragment in non_empty:
        west, north, east, south = fragment.tile.box
        window = np.s_[
            : fragment.tile.band_count, north - y : south - y, west - x : east - x
        ]
        rank_indexes = np.array(
            [rank_to_index.get(rank, sentinel_index) for rank in fragment.ranks],
            np.int32,
        )
        candidate_owners = (
            rank_indexes[0]
            if fragment.owners is None
            else rank_indexes[fragment.owners]
        )
        update_mask = (candidate_owners < owners[window]) & ~np.isnan(
            fragment.tile.cells
        )
        np.copyto(cells[window], fragment.tile.cells, where=update_mask)
        np.copyto(owners[window], candidate_owners, where=update_mask)

    tile = Tile(
        top_ranked.tile.cols,
        top_ranked.tile.rows,
        top_ranked.tile.cell_type,
        cells,
        x,
        y,
    )
    if sentinel_index == 1:
        return Fragment(tile, ranks, None, floor, placement)
    # Keep the first rank even if no cell uses it: it determines whether the tile exists.
    keep_mask = np.zeros(sentinel_index + 1, bool)
    keep_mask[owners] = keep_mask[0] = True
    new_indexes = np.cumsum(keep_mask, dtype=np.int32) - 1
    # Missing cells need a valid index too, since the result may be merged again.
    new_indexes[sentinel_index] = 0
    ranks = [rank for rank, keep in zip(ranks, keep_mask) if keep]
    return Fragment(
        tile, ranks, new_indexes[owners] if len(ranks) > 1 else None, floor, placement
    )


def _get_index_dtype(ranks: Sequence[Rank]) -> str:
    return "|u1" if len(ranks) <= 256 else "<u4"
