"""Imagery analysis queries: statistics, area queries, point sampling and connected regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadloom.operators import areas, points, regions, statistics
from quadloom.operators.borders import fill_gaps
from quadloom.operators.coloring import render_tiles
from quadloom.operators.joins import broadcast_if_small
from quadloom.operators.tiles import checksum_bands
from quadloom.plans import land_cover
from quadloom.queries.inputs import (
    load_areas,
    load_chunks,
    load_palettes,
    load_tiles,
    resolve_output_folder,
)
from quadloom.schema import TILE_KEY
from quadloom.sources.tables import load_table


def band_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation for each band of each source."""
    return statistics.compute_band_statistics(load_chunks(spark, tables)).select(
        "source_id",
        "band",
        "n",
        "n_missing",
        "min_value",
        "max_value",
        "mean",
        "stddev",
    )


def layer_value_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a 256-bin histogram for each band of each stored level."""
    return statistics.compute_histogram(load_tiles(spark, tables), bins=256)


def approx_ramp_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Compute 16 approximate quantile breaks per layer of untiled imagery."""
    return statistics.approximate_quantiles(load_chunks(spark, tables), stops=16)


def extent_to_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Return the tile key range that covers each requested area."""
    area_bounds = areas.with_area_key_bounds(load_areas(spark, tables))
    return area_bounds.select("area_id", "status", "bounds.*", "n_keys")


def query_layer_by_extent(spark: SparkSession, tables: str) -> DataFrame:
    """Crop the stored tiles to each area and return their band 0 checksums."""
    cropped = areas.crop_to_areas(load_tiles(spark, tables), load_areas(spark, tables))
    checksums = checksum_bands(cropped, "area_id", "tile_col", "tile_row", "inside")
    return checksums.filter("band = 0").drop("band")


def area_statistics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute zonal statistics of the stored band 0 values in each area."""
    return areas.area_statistics(load_tiles(spark, tables), load_areas(spark, tables))


def render_area_images(spark: SparkSession, tables: str) -> DataFrame:
    """Render each area as a 256x256 PNG."""
    stitched = areas.stitch_areas(load_tiles(spark, tables), load_areas(spark, tables))
    images = render_tiles(stitched, load_palettes(spark, tables))
    checksum_cols = "transparent", "color_sum", "color_weighted AS weighted"
    return images.selectExpr("area_id", *checksum_cols, "content")


def sample_points(spark: SparkSession, tables: str) -> DataFrame:
    """Sample the imagery's band values at each ground point."""
    ground_points = load_table(spark, tables, "ground_points")
    location_flags = ground_points.select(
        "point_id", points.is_located().alias("located")
    ).distinct()
    samples = points.sample_chunks_at_points(load_chunks(spark, tables), ground_points)
    return location_flags.join(samples, "point_id", "left").selectExpr(
        "point_id",
        "if(source_id IS NOT NULL, 'ok', if(located, 'no_value', 'unlocated')) AS status",
        "source_id",
        "x",
        "y",
        *(f"get(values, {band}) AS band_{band}" for band in range(4)),
    )


def classify_land_cover(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train a land cover classifier on the ground points, holding out every fifth for testing."""
    chunks = load_chunks(spark, tables)
    ground_points = load_table(spark, tables, "ground_points")
    folder = resolve_output_folder(spark, output, "land-cover")
    predictions = land_cover.classify_land_cover(
        chunks, ground_points, F.col("point_id") % 5 == 0, folder
    )
    return predictions.select("point_id", "source_id", "label", "role", "predicted")


def fill_nodata_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Fill band 0 nodata gaps in each stored level, up to eight cells from existing values."""
    filled = fill_gaps(load_tiles(spark, tables), steps=8)
    return checksum_bands(filled, *TILE_KEY, "filled").drop("band")


def coverage_islands(spark: SparkSession, tables: str) -> DataFrame:
    """Find the connected components (islands) of tiles in each stored level."""
    return regions.find_coverage_islands(load_tiles(spark, tables))


def class_regions(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected regions of the same class in the layers that have a palette."""
    palette_layers = broadcast_if_small(
        load_palettes(spark, tables).select("layer").distinct()
    )
    return regions.find_class_regions(
        load_tiles(spark, tables).join(palette_layers, "layer", "left_semi")
    )
