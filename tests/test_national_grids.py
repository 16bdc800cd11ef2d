"""Test coordinate reference systems (CRS) loaded from a table, and ingest of files that use them."""

import numpy as np
import pytest

from quadloom.functions.crs import read_crs_definitions
from quadloom.plans.ingest import ingest
from quadloom.queries.ingest import ingest_any_crs
from quadloom.queries.tiling import reproject_national_grids
from quadloom.sources.tables import load_table
from tests.support import brute_force
from tests.support.national_grids import project
from tests.support.tiff_builder import Tiff

AIRY = (6377563.396, 299.32496)
BESSEL = (6377397.155, 299.15281)
DUTCH_GRID_PARAMS = 5.38763889, 52.15616056, 0, 0, 155e3, 463e3, 0.9999079


def get_sample_lon_lat(crs_definition):
    """Return a longitude and latitude within the area of use of the CRS."""
    return (
        crs_definition["lon_0"] + 1.3,
        np.clip(crs_definition["lat_1"] or crs_definition["lat_0"], -75, 75) + 0.7,
    )


def make_tiff_case(crs_definition, lon, lat, **layout):
    """Return a small TIFF with its top-left corner at (lon, lat) and its expected zoom-15 cells."""
    samples = np.random.default_rng(0).integers(0, 200, (1, 21, 17)).astype("uint8")
    tiff = Tiff(
        samples,
        *project(crs_definition, lon, lat),
        epsg=int(crs_definition["crs"][5:]),
        **layout,
    )
    cell_grid = brute_force.band_to_grid(np.where(samples[0] == 0, np.nan, samples[0]))
    source = brute_force.SourceBand(
        cell_grid, set(np.ndindex(17, 21)), "", tiff.xmin, tiff.ymax, 5, 5
    )
    grid_size, (x, y) = 256 << 15, brute_force.project_from_lon_lat(
        "EPSG:3857", lon, lat
    )
    cell_size = 2 * brute_force.H / grid_size
    radius = int(40 / np.cos(np.radians(lat)))
    warped = {}
    first_col, first_row = (
        int((brute_force.H + coord) / cell_size) - radius for coord in (x, -y)
    )
    for j in range(first_row, first_row + 2 * radius):
        for i in range(first_col, first_col + 2 * radius):
            center = (i + 0.5) * cell_size - brute_force.H, brute_force.H - (
                j + 0.5
            ) * cell_size
            point = project(
                crs_definition, *brute_force.project_from_mercator("EPSG:4326", *center)
            )
            if (value := source.sample(*point, "bilinear")) is not None:
                warped[i % grid_size, j] = value
    return tiff, brute_force.rounded(warped)


def test_all_imagery_with_defined_crs_is_reprojected(spark, tiny):
    definitions = read_crs_definitions(load_table(spark, tiny, "crs_definitions"))
    report = reproject_national_grids(spark, tiny).collect()
    assert not any(
        row.status == "unknown_crs" for row in report if row.crs in definitions
    )
    assert (
        len(
            {
                definitions[row.crs].family
                for row in report
                if row.n and row.crs in definitions
            }
        )
        > 4
    )
