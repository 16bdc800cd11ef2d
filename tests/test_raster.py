"""Test executor-side raster helpers: packing, merging, labeling and clustering."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from quadloom.raster.clustering import cluster_colors
from quadloom.raster.fragment import Fragment, combine_fragments
from quadloom.raster.labels import label_regions
from quadloom.raster.tile import Tile
from tests.support import brute_force

CELL_VALUE_STRATEGY = st.one_of(
    st.just(np.nan),
    st.integers(-(2**33), 2**33),
    st.integers(-1, 256),
    st.floats(allow_infinity=False),
)
LOW_CARDINALITY_STRATEGY = st.sampled_from([np.nan, 1.0, 2.0])


@given(
    arrays(
        float,
        array_shapes(min_dims=3, max_dims=3, min_side=1, max_side=5),
        elements=CELL_VALUE_STRATEGY,
    )
)
def test_pack_unpack_round_trip_is_lossless(cells):
    tile = Tile(9, 8, "float64", cells, 2, 3)
    np.testing.assert_array_equal(Tile.unpack(**tile.pack()).dense(), tile.dense())


def test_packed_size_depends_on_value_range_and_sparsity():
    cells = np.full((1, 256, 256), 200.0)
    assert len(Tile.of(cells, "float64").pack()["cells"]) < 256 * 256 + 32
    cells[:, 2:] = np.nan
    assert len(Tile.of(cells, "float64").pack()["cells"]) < 700


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["put", "patch", "delete"]),
            arrays(float, (2, 2, 3), elements=LOW_CARDINALITY_STRATEGY),
        ),
        min_size=1,
        max_size=8,
    ),
    st.randoms(),
)
@settings(max_examples=300)
def test_merge_in_any_order_and_grouping_matches_sequential_updates(updates, rng):
    expected, fragments = None, []
    for seq, (operation, cells) in enumerate(updates):
        cells = None if operation == "delete" else cells + 10 * seq
        patches_existing = operation == "patch" and expected is not None
        expected = (
            np.where(np.isnan(cells), expected, cells) if patches_existing else cells
        )
        tile = None if cells is None else Tile.of(cells, "uint8")
        fragments.append(
            Fragment(tile, [(-seq,)], floor=None if operation == "patch" else (-seq,))
        )
    fragments += rng.choices(fragments, k=3)
    while len(fragments) > 1:
        rng.shuffle(fragments)
        count = rng.randint(2, len(fragments))
        merged = combine_fragments(fragments[:count])
        unpacked_tile = merged.tile and Tile.unpack(**merged.tile.pack())
        fragments[:count] = [Fragment.restore(unpacked_tile, merged.origin())]
    np.testing.assert_array_equal(
        fragments[0].tile and fragments[0].tile.dense(), expected
    )


def test_merge_drops_ranks_that_contribute_no_cells():
    fragments = [
        Fragment(Tile.of(np.full((1, 2, 2), float(i)), "int16"), [(i,)])
        for i in range(500)
    ]
    assert combine_fragments(fragments).ranks == [(0,)]


def test_merged_fragment_with_nodata_can_be_merged_again():
    rows = [1, np.nan, np.nan, np.nan], [9, 2, np.nan, np.nan], [9, 9, 3, np.nan]
    first, second, third = (
        Fragment(Tile.of(np.array([[row]]), "uint8"), [(rank,)])
        for rank, row in enumerate(rows)
    )
    merged = combine_fragments([combine_fragments([first, third]), second])
    np.testing.assert_array_equal(merged.tile.dense(), [[[1, 2, 3, np.nan]]])


@given(
    arrays(
        float,
        array_shapes(min_dims=2, max_dims=2, max_side=12),
        elements=LOW_CARDINALITY_STRATEGY,
    )
)
def test_labels_match_flood_fill(band):
    labels, first_cell_indices = label_regions(band)
    regions = brute_force.find_connected_regions(brute_force.band_to_grid(band))
    assert first_cell_indices.tolist() == [
        cells[0][1] * band.shape[1] + cells[0][0] for cells in regions
    ]
    assert all(
        labels[y, x] == index for index, cells in enumerate(regions) for x, y in cells
    )


@given(st.sets(st.tuples(*[st.integers(0, 3)] * 3), min_size=1), st.randoms())
@settings(deadline=None, max_examples=50)
def test_clusters_are_distinct_sorted_and_non_empty(colors, rng):
    points = np.array(sorted(colors))
    centroids = cluster_colors(
        points, np.array([rng.choice([1, 10**9]) for _ in colors]), 16
    )
    assert list(map(tuple, centroids)) == sorted(set(map(tuple, centroids)))
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert len(set(nearest)) == len(centroids) == min(16, len(colors))
