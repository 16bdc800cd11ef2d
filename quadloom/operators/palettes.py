"""Learn a small palette for each true-colour layer using k-means colour quantization."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quadloom.batches import Row, build_schema, parse_schema, map_partitions
from quadloom.operators.statistics import batch_values_by_key
from quadloom.operators.tiles import deduplicate_tiles, select_first_bands
from quadloom.raster.clustering import cluster_colors, squared_distances
from quadloom.raster.pixels import to_channel_levels
from quadloom.raster.tile import Tile
from quadloom.schema import TILE_KEY
from quadloom.session import materialize, temporary_tables

_SEEDING_PASSES = 3
_CANDIDATES_PER_ENTRY = 16
_PALETTE_ENTRY_SCHEMA = "layer string, entry int, red int, green int, blue int, cells bigint, squared_error bigint"

# Maps each layer to an array of colours, with one (red, green, blue) row per colour.
LayerColors = dict[str, np.ndarray]


def learn_palettes(tiles: DataFrame, size: int = 16) -> DataFrame:
    """Use k-means to choose up to ``size`` colours for each layer with three or more bands.

    Each ``entry`` has its ``red``, ``green`` and ``blue`` values, the number of ``cells`` assigned
    to it and their ``squared_error``. A colour histogram is built in one pass. Initialization and
    Lloyd iterations aggregate over the full histogram, and each layer iterates until its error
    stops decreasing.
    """
    palette_rows, previous_errors = [], {}
    with temporary_tables(tiles.sparkSession):
        counts = materialize(color_counts(tiles))
        unconverged = _init_centroids(counts, size)
        while unconverged:
            for layer, (cell_counts, error, sums, outliers) in _compute_cluster_stats(
                counts, unconverged
            ).items():
                centroids = unconverged.pop(layer)
                updated = centroids.copy()
                if cell_counts.all():
                    updated = (2 * sums + cell_counts[:, None]) // (
                        2 * cell_counts[:, None]
                    )
                    if (
                        np.array_equal(updated, centroids)
                        or previous_errors.get(layer) == error.sum()
                    ):
                        entries = np.column_stack(
                            [centroids, cell_counts, error]
                        ).tolist()
                        palette_rows += [
                            (layer, entry, *row) for entry, row in enumerate(entries)
                        ]
                        continue
                else:
                    updated[cell_counts.argmin()] = outliers[error.argmax()]
                unconverged[layer], previous_errors[layer] = (
                    updated[np.lexsort(updated.T[::-1])],
                    error.sum(),
                )
    return tiles.sparkSession.createDataFrame(palette_rows, _PALETTE_ENTRY_SCHEMA)


def as_palette_table(palettes: DataFrame) -> DataFrame:
    """Convert the result of ``learn_palettes`` to a palette table of opaque colours."""
    rgba = "(bigint(red) << 24) + (green << 16) + (blue << 8) + 255"
    return palettes.selectExpr("layer", "entry AS value", f"{rgba} AS rgba")


def color_counts(tiles: DataFrame) -> DataFrame:
    """Count the ``cells`` with values in bands 0 to 2, per layer and 24-bit ``rgb`` colour."""

    def pack_colors(tile: Tile) -> np.ndarray:
        red, green, blue = to_channel_levels(tile.cells).astype(np.int32)
        return (red << 16 | green << 8 | blue)[~np.isnan(tile.cells).any(axis=0)]

    def count_colors(rows: Iterator[Row]) -> Iterator[Row]:
        for row, colors in batch_values_by_key(rows, ["layer"], pack_colors):
            yield row | dict(
                zip(("rgb", "cells"), np.unique(colors, return_counts=True))
            )

    rgb_tiles = deduplicate_tiles(
        select_first_bands(tiles.select(*TILE_KEY, "tile"), 3)
    )
    schema = parse_schema("layer string, rgb array<int>, cells array<bigint>")
    partial_counts = map_partitions(rgb_tiles, count_colors, schema)
    by_color = partial_counts.selectExpr(
        "layer", "inline(arrays_zip(rgb, cells))"
    ).groupBy("layer", "rgb")
    return by_color.agg(F.sum("cells").alias("cells"))


def _init_centroids(counts: DataFrame, size: int) -> LayerColors:
    """Choose initial centroids with k-means|| (Bahmani et al., 2012).

    Each pass samples candidates in proportion to their error against the earlier candidates. The
    candidates are then weighted by the number of cells assigned to them and clustered.
    """
    candidates: LayerColors = {}
    for seed in range(_SEEDING_PASSES):
        uniform = f"((xxhash64({seed}, rgb) >>> 11) + 1) / {2**53}"
        sampling_window = Window.partitionBy("layer").orderBy(
            F.expr(f"-ln({uniform}) / error"), "rgb"
        )
        eligible = _nearest(counts, candidates).filter("error > 0")
        sampled = eligible.withColumn("place", F.row_number().over(sampling_window))
        sampled = sampled.filter(F.col("place") <= _CANDIDATES_PER_ENTRY * size)
        for layer, packed in (
            sampled.groupBy("layer").agg(F.collect_list("rgb")).collect()
        ):
            combined = [*candidates.get(layer, []), *_unpack_rgb(packed)]
            candidates[layer] = np.unique(combined, axis=0)
    weights = {
        layer: cells
        for layer, (cells, *_) in _compute_cluster_stats(counts, candidates).items()
    }
    return {
        layer: cluster_colors(candidates[layer], weights[layer], size)
        for layer in candidates
    }


def _compute_cluster_stats(
    counts: DataFrame, centroids: LayerColors
) -> dict[str, tuple[np.ndarray, ...]]:
    """Return each cluster's cell count, error, channel sums and highest-error colour, by layer."""
    channel_sums = (
        F.expr(f"sum(cells * ((rgb >> {shift}) & 255))") for shift in (16, 8, 0)
    )
    max_error_color = F.expr("max_by(rgb, (error, rgb))")
    assigned = _nearest(counts.filter(F.col("layer").isin(*centroids)), centroids)
    totals = assigned.groupBy("layer", "entry").agg(
        F.sum("cells"), F.sum("error"), *channel_sums, max_error_color
    )
    stats = {
        layer: np.zeros((len(entries), 6), np.int64)
        for layer, entries in centroids.items()
    }
    for layer, entry, *values in totals.collect():
        stats[layer][entry] = values
    return {
        layer: (rows[:, 0], rows[:, 1], rows[:, 2:5], _unpack_rgb(rows[:, 5]))
        for layer, rows in stats.items()
    }


def _nearest(counts: DataFrame, centroids: LayerColors) -> DataFrame:
    """Add the index of the nearest centroid as ``entry``, and the cells' total squared ``error``.

    Ties go to the lowest index. In a layer without centroids, every cell has an error of 1.
    """

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layers = batch["layer"].dictionary_encode()
            points = _unpack_rgb(batch["rgb"])
            entries = np.zeros(len(batch), np.int64)
            distances = np.ones(len(batch), np.int64)
            for code, layer in enumerate(layers.dictionary.to_pylist()):
                if layer in centroids:
                    mask = layers.indices.to_numpy() == code
                    distance_matrix = squared_distances(centroids[layer], points[mask])
                    entries[mask], distances[mask] = distance_matrix.argmin(
                        axis=0
                    ), distance_matrix.min(axis=0)
            error = distances * batch["cells"].to_numpy()
            yield pa.record_batch([*batch.columns, entries, error], schema.names)

    schema = build_schema(counts, counts.columns, "entry bigint, error bigint")
    return counts.mapInArrow(assign_clusters, schema)


def _unpack_rgb(packed) -> np.ndarray:
    return np.asarray(packed, np.int64)[:, None] >> [16, 8, 0] & 255
