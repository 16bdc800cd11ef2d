"""Test rendered images, decoded by the JDK, against brute-force reference colors."""

import math
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from quadloom.operators import palettes
from quadloom.operators.coloring import apply_color_ramp, render_tiles
from quadloom.queries import analysis, rendering, requests
from quadloom.queries.statements import load_statement
from quadloom.sources.outputs import read_published
from tests.support import brute_force
from tests.support.compare import run_sql
from tests.support.java_images import decode_image
from tests.support.rows import (
    make_chunk_rows,
    layer_palettes,
    read_rows,
    read_valid_tiles,
    make_dataframe,
    tile_row,
    write_tables,
)


def expected_colors(tables):
    get_palette = layer_palettes(tables).get
    tiles = read_valid_tiles(tables)
    return {
        key: brute_force.compute_tile_colors(cells, get_palette(key[0]))
        for key, cells in tiles.items()
    }


def assert_png_matches(spark, row, colors):
    assert (row.transparent, row.color_sum) == ((colors % 256 == 0).sum(), colors.sum())
    assert row.weighted == pytest.approx(brute_force.weighted_sum(colors), rel=1e-12)
    np.testing.assert_array_equal(
        decode_image(spark, row.content), brute_force.unpack_rgba_channels(colors)
    )


def test_png_tiles(spark, tables):
    expected = expected_colors(tables)
    for row in rendering.render_png(spark, tables).collect():
        colors = expected.pop(row[:4])
        assert (row.media_type, row.width) == ("image/png", len(colors))
        assert_png_matches(spark, row, colors)
    assert not expected


def test_jpeg_tiles(spark, tables):
    expected = expected_colors(tables)
    for row in rendering.render_jpeg(spark, tables).collect():
        rgb = brute_force.unpack_rgba_channels(expected.pop(row[:4]))[:3]
        checksums = *rgb.sum(axis=(1, 2)), brute_force.weighted_sum(rgb.sum(axis=0))
        assert row[4:-1] == ("image/jpeg", rgb.shape[2], *checksums)
        assert (
            np.abs(decode_image(spark, row.content) - rgb).mean(axis=(1, 2)).max() <= 8
        )
    assert not expected


def test_area_images(spark, tables):
    tiles = expected_colors(tables)
    tile_sizes = {key[0]: len(colors) for key, colors in tiles.items()}
    areas = {area["area_id"]: area for area in read_rows(tables, "query_areas")}
    statuses = run_sql(load_statement("extent_to_keys"), tables).to_pylist()
    rows = analysis.render_area_images(spark, tables).collect()
    valid_area_ids = [
        area["area_id"] for area in statuses if area["status"] != "invalid"
    ]
    assert sorted(row.area_id for row in rows) == sorted(valid_area_ids)
    for row in rows:
        _, layer, zoom, extent = areas[row.area_id].values()
        (xmin, ymin, xmax, ymax), tile_size = extent.values(), tile_sizes.get(layer, 1)
        cell_size, fractions = 2 * brute_force.H / (tile_size << zoom), [
            (i + 0.5) / 256 for i in range(256)
        ]
        x_offsets = [
            xmin + fraction * (xmax - xmin) + brute_force.H for fraction in fractions
        ]
        y_offsets = [
            brute_force.H - ymax + fraction * (ymax - ymin) for fraction in fractions
        ]
        xs, ys = (
            [
                divmod(math.floor(offset / cell_size + 1e-6), tile_size)
                for offset in axis
            ]
            for axis in (x_offsets, y_offsets)
        )
        empty_tile = np.zeros((tile_size, tile_size), int)
        colors = [
            [
                tiles.get((layer, zoom, col_index, row_index), empty_tile)[y, x]
                for col_index, x in xs
            ]
            for row_index, y in ys
        ]
        assert_png_matches(spark, row, np.array(colors))


def test_exported_jpeg_preserves_cell_positions(spark, tmp_path):
    grey = np.add.outer(np.arange(256) // 2, np.arange(256) // 5)
    chunks = make_chunk_rows(grey[None], 100, (0, 0), brute_force.H / 256)
    request_rows = [{"request_id": 1, "layer": "plain", "path": "/tms/1/1/1"}]
    tables = write_tables(tmp_path, raster_chunks=chunks, tile_requests=request_rows)
    (row,) = requests.export_tiles_jpeg(spark, tables).collect()
    assert (row.grey_sum, row.weighted) == (grey.sum(), brute_force.weighted_sum(grey))
    assert np.abs(decode_image(spark, row.content) - grey).max() <= 8


@pytest.mark.parametrize(
    "serve", [requests.serve_tiles_from_catalog, requests.serve_tiles_on_demand]
)
def test_every_successful_request_has_published_image(spark, awkward, tmp_path, serve):
    responses_df = (
        serve(spark, awkward, tmp_path)
        .filter("status = 'ok'")
        .select("request_id", "color_sum")
    )
    joined_df = responses_df.join(
        requests.parse_tile_requests(spark, awkward), "request_id"
    )
    images = {row[:4]: row for row in read_published(spark, tmp_path).collect()}
    for row in joined_df.collect():
        image = images[row.layer, row.zoom, row.tile_col, row.tile_row]
        signature = b"\x89PNG" if image.media_type == "image/png" else b"\xff\xd8"
        assert image.color_sum == row.color_sum and image.content.startswith(signature)


def test_renders_custom_color_ramp(spark):
    tiles_df = make_dataframe(
        spark,
        "layer_tiles",
        [tile_row("plain", 0, 0, 0, [[5, 70], [None, 900]], "int16")],
    )
    colored_df = apply_color_ramp(tiles_df, 0xFF0000FF, 0x0000FF01, stops=3)
    (image,) = render_tiles(colored_df.selectExpr("layer", "colors AS tile")).collect()
    expected = np.array([[0xFF0000FF, 0x80008080], [0, 0x0000FF01]])
    np.testing.assert_array_equal(
        decode_image(spark, image.content), brute_force.unpack_rgba_channels(expected)
    )


def count_colors_by_layer(tables):
    histograms = {}
    for key, cells in read_valid_tiles(tables).items():
        if len(cells) >= 3:
            valid_pixels = cells[:3, ~np.isnan(cells[:3]).any(axis=0)]
            colors = np.clip(valid_pixels, 0, 255).astype(int).T.tolist()
            histograms.setdefault(key[0], Counter()).update(map(tuple, colors))
    return {
        layer: (np.array(list(counts)), np.array(list(counts.values())))
        for layer, counts in histograms.items()
    }


def compute_best_fit_error(colors, counts):
    rng, errors = np.random.default_rng(0), []
    for _ in range(5):
        centroids = colors[rng.permutation(len(colors))[:16]].astype(float)
        for _ in range(20):
            distances = np.square(colors[:, None] - centroids).sum(axis=2)
            nearest = distances.argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = np.average(
                    colors[nearest == cluster], 0, counts[nearest == cluster]
                )
        errors.append(distances.min(axis=1) @ counts)
    return min(errors)


def test_learned_palettes_approximate_kmeans_and_report_exact_metrics(
    spark, tables, tmp_path
):
    rows = sorted(rendering.learn_palette(spark, tables, tmp_path).collect())
    histograms = count_colors_by_layer(tables)
    assert {row.layer for row in rows} == set(histograms)
    for layer, (colors, counts) in histograms.items():
        entries = [row for row in rows if row.layer == layer]
        assert [row.entry for row in entries] == list(range(min(16, len(colors))))
        assert [row[2:5] for row in entries] == sorted({row[2:5] for row in entries})
        distances = np.square(colors[:, None] - [row[2:5] for row in entries]).sum(
            axis=2
        )
        nearest = distances.argmin(axis=1)
        errors = distances.min(axis=1) * counts
        assert [row.cells for row in entries] == np.bincount(nearest, counts).tolist()
        assert [row.squared_error for row in entries] == np.bincount(
            nearest, errors
        ).tolist()
        assert errors.sum() <= 1.2 * compute_best_fit_error(colors, counts)
    published = sorted(read_published(spark, tmp_path).collect())
    assert published == [
        (*row[:2], int.from_bytes(bytes([*row[2:5], 255]))) for row in rows
    ]


def test_high_cardinality_palette_uses_cluster_centroids_not_modes(spark):
    corners = np.array(list(product((35, 99, 163, 227), (67, 195), (67, 195))))
    clusters = (corners[:, None] + list(np.ndindex(10, 10, 10))).reshape(-1, 3)
    noise = np.random.default_rng(0).integers(0, 256, (12_000, 3))
    weighted_colors = [(clusters, 130), (corners, 5), (noise, 1)]
    rows = [
        tile_row("many", 9, n, i, colors.T[:, None])
        for i, (colors, n) in enumerate(weighted_colors)
    ]
    exploded_col = F.expr("explode(sequence(1, tile_col))")
    tiles_df = make_dataframe(spark, "layer_tiles", rows).withColumn(
        "tile_col", exploded_col
    )
    palettes_df = palettes.learn_palettes(tiles_df)
    centroid_error = sum(
        n * np.square(colors[:, None] - (corners + 4)).sum(axis=2).min(axis=1).sum()
        for colors, n in weighted_colors
    )
    assert sum(row.squared_error for row in palettes_df.collect()) <= centroid_error


def test_low_cardinality_palette_preserves_exact_colors(spark):
    cells = [[[9, 9], [300, None]], [[1, 1], [2, 2]], [[0.9, 0], [-5, 3]]]
    tiles_df = make_dataframe(
        spark, "layer_tiles", [tile_row("few", 0, 0, 0, cells, "float32")]
    )
    entries = sorted(palettes.learn_palettes(tiles_df).collect())
    assert entries == [("few", 0, 9, 1, 0, 2, 0), ("few", 1, 255, 2, 0, 1, 0)]
