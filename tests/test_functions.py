"""Test column functions against known inputs and outputs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadloom.functions import cells, color, grid
from quadloom.operators.metadata import layout_report
from quadloom.operators.tiles import (
    has_value,
    explode_cells,
    pack_tiles,
    filter_valid_chunks,
    filter_valid_tiles,
)
from quadloom.schema import CHUNK_KEY
from tests.support.awkward import MALFORMED_TILES
from tests.support.rows import (
    assert_tiles_equal,
    make_chunk_rows,
    collect_tiles,
    make_dataframe,
    tile_row,
)


def evaluate_columns(spark, *columns):
    return tuple(spark.range(1).select(*columns).first())


def apply_tile_expression(spark, column, values, cell_type="float64"):
    tiles_df = make_dataframe(
        spark, "layer_tiles", [tile_row("plain", 0, 0, 0, values, cell_type)]
    )
    (result,) = collect_tiles(tiles_df.withColumn("tile", column)).values()
    return [None if np.isnan(value) else value for value in result.flat]


def test_zorder_interleaves_column_and_row_bits(spark):
    keys = [(1, 0), (0, 1), (3, 5), (26978, 12416), (2**30 - 1, 2**30 - 1)]
    interleaved = evaluate_columns(spark, *(grid.zorder_key(*key) for key in keys))
    assert interleaved == (1, 2, 39, 507614212, 2**60 - 1)


def test_zoom_for_resolution(spark):
    resolutions = [4.6, 4.0, 1e9, 1e-9, float("nan")]
    assert evaluate_columns(spark, *map(grid.zoom_for_resolution, resolutions)) == (
        15,
        16,
        0,
        30,
        30,
    )


def test_key_to_extent_round_trips(spark):
    keys_df = spark.range(31_000).selectExpr(
        "int(id % 31) AS zoom",
        "pmod(hash(id), 1 << zoom) AS col",
        "pmod(hash(-id), 1 << zoom) AS row",
    )
    bounds = grid.extent_to_keys(grid.key_to_extent("zoom", "col", "row"), "zoom")
    is_exact_match = (grid.key_count("bounds") == 1) & grid.within_bounds(
        "bounds", "col", "row"
    )
    bounds_df = keys_df.select("*", F.explode(F.array(bounds)).alias("bounds"))
    assert bounds_df.filter(is_exact_match).count() == 31_000


@pytest.mark.parametrize("zooms", [(16, 15), (-1, 3), (0, 31)])
def test_invalid_zoom_range_raises(spark, zooms):
    with pytest.raises(ValueError):
        layout_report(make_dataframe(spark, "raster_chunks", []), *zooms)


@pytest.mark.parametrize(
    "cell_type, overflow, expected",
    [
        ("int8", "wrap", [127, -128, -56, -1, 0, None]),
        ("int8", "clamp", [127, 127, 127, -1, 127, None]),
        ("uint8", "wrap", [127, 128, 200, 255, 0, None]),
        ("uint16", "clamp", [127, 128, 200, 0, 65535, None]),
        ("int32", "wrap", [127, 128, 200, -1, 0, None]),
        (
            "float32",
            "wrap",
            [np.float32(127.9), 128, 200, -1.75, np.finfo("float32").max, None],
        ),
        ("float64", "wrap", [127.9, 128, 200, -1.75, 1e300, None]),
    ],
)
def test_conversion_truncates_and_then_wraps_or_clamps(
    spark, cell_type, overflow, expected
):
    converted = cells.convert_cell_type("tile", cell_type, overflow)
    assert (
        apply_tile_expression(spark, converted, [127.9, 128, 200, -1.75, 1e300, None])
        == expected
    )


def test_nodata_never_applies_to_computed_values(spark):
    chunks_df = filter_valid_chunks(
        make_dataframe(
            spark,
            "raster_chunks",
            make_chunk_rows(np.array([[[0, 256, 5]]]), 4, nodata=0),
        )
    )
    wrapped_df = chunks_df.withColumn("tile", cells.convert_cell_type("tile", "uint8"))
    assert_tiles_equal(
        collect_tiles(filter_valid_chunks(wrapped_df), CHUNK_KEY),
        {(1, 0, 0): [None, 0, 5]},
    )


def test_cell_functions_compose_and_skip_nodata(spark):
    mapped = cells.map_cells(
        cells.set_nodata("tile", 0), lambda values: values + len(values), "int8"
    )
    assert apply_tile_expression(spark, mapped, [-0.0, 1.5, None, np.inf, 126]) == [
        None,
        3,
        None,
        None,
        -128,
    ]


def test_colors_are_packed_and_reordered_as_unsigned_integers(spark):
    bands = [
        [[200, None, None]],
        [[100.9, 300, None]],
        [[50, -4, None]],
        [[0, 255, None]],
    ]
    rgba = color.rgb_composite("tile")
    assert apply_tile_expression(spark, rgba, bands) == [0xC8643200, 0x00FF00FF, 0]
    assert apply_tile_expression(spark, color.rgba_to_argb(rgba), bands) == [
        0x00C86432,
        0xFF00FF00,
        0,
    ]
    reversed_bands = apply_tile_expression(
        spark, color.rgb_composite(cells.select_bands("tile", [2, 1, 0])), bands
    )
    assert reversed_bands[0] == 0x3264C8FF


def test_color_space_names(spark):
    names = (color.color_space_name(F.lit(code)) for code in (0, 3, 6, 7, -1, 2**40))
    assert evaluate_columns(spark, *names) == (
        "WhiteIsZero",
        "Palette",
        "YCbCr",
        "Other",
        "Other",
        "Other",
    )


def test_packed_and_unpacked_tiles_are_equivalent(spark):
    rows = [
        tile_row("plain", 1, 0, 0, [[1.5, None], [np.inf, -2]]),
        tile_row("plain", 1, 1, 0, [None]),
    ]
    rows += [
        tile_row("damaged", 1, 0, 0, None) | {"tile": tile} for tile in MALFORMED_TILES
    ]
    tiles_df = make_dataframe(spark, "layer_tiles", rows).coalesce(1)
    for valid_df in (
        filter_valid_tiles(tiles_df),
        filter_valid_tiles(pack_tiles(tiles_df)),
    ):
        assert valid_df.select(has_value(valid_df)).collect() == [(True,), (False,)]
        assert [row.value for row in explode_cells(valid_df).collect()] == [
            1.5,
            None,
            None,
            -2,
            None,
        ]
